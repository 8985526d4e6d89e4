-- uses: clean_addresses, delivered_records
FROM clean_addresses
ANTI JOIN delivered_records ON file_name = 'address.csv' AND number = entity_number
UNION ALL BY NAME
SELECT line_no, number AS entity_number, f['TypeOfAddress'] AS type_of_address, f['Zipcode'] AS zipcode,
    f['MunicipalityFR'] AS municipality_fr, f['MunicipalityNL'] AS municipality_nl, f['StreetFR'] AS street_fr,
    f['StreetNL'] AS street_nl, f['HouseNumber'] AS house_number, f['Box'] AS box, f['CountryFR'] AS country_fr,
    f['CountryNL'] AS country_nl
FROM delivered_records WHERE file_name = 'address.csv'
