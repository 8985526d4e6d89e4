-- uses: clean_denominations
SELECT DISTINCT ON (entity_number, type_of_denomination) entity_number, type_of_denomination, denomination
FROM clean_denominations
ORDER BY CASE lang WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END, line_no
