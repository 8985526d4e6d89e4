-- uses: extract_records
SELECT regexp_replace(fields[list_position(header, 'EntityNumber')], '[. \t\r\n]', '', 'g') AS entity_number,
    fields[list_position(header, 'TypeOfAddress')] AS type_of_address,
    fields[list_position(header, 'Zipcode')] AS zipcode,
    fields[list_position(header, 'MunicipalityFR')] AS municipality_fr,
    fields[list_position(header, 'MunicipalityNL')] AS municipality_nl,
    fields[list_position(header, 'StreetFR')] AS street_fr,
    fields[list_position(header, 'StreetNL')] AS street_nl,
    fields[list_position(header, 'HouseNumber')] AS house_number,
    fields[list_position(header, 'Box')] AS box,
    fields[list_position(header, 'CountryFR')] AS country_fr,
    fields[list_position(header, 'CountryNL')] AS country_nl,
    fields[list_position(header, 'Remark')] AS remark
FROM extract_records
WHERE file_name = 'address.csv'
