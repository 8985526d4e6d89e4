-- uses: clean_addresses
SELECT DISTINCT ON (entity_number) entity_number, zipcode,
    coalesce(municipality_fr, municipality_nl) AS municipality, coalesce(street_fr, street_nl) AS street,
    house_number, box, coalesce(country_fr, country_nl) AS country
FROM clean_addresses
WHERE type_of_address = 'REGO' AND entity_number IS NOT NULL
ORDER BY line_no
