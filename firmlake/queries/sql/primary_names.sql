-- uses: clean_denominations
SELECT DISTINCT ON (entity_number) entity_number AS enterprise_number, denomination AS primary_name
FROM clean_denominations
ORDER BY type_of_denomination IS DISTINCT FROM '001', lang IS DISTINCT FROM '1', line_no
