-- uses: clean_addresses
SELECT DISTINCT ON (entity_number) * EXCLUDE (line_no)
FROM clean_addresses
WHERE entity_number IS NOT NULL
ORDER BY type_of_address IS DISTINCT FROM 'REGO', line_no
