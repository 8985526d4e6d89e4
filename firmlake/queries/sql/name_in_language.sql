-- uses: clean_denominations
SELECT entity_number,
    coalesce(max(denomination) FILTER (lang = '1'), 'N/A') AS name_fr,
    coalesce(max(denomination) FILTER (lang = '2'), 'N/A') AS name_nl
FROM (
    SELECT DISTINCT ON (entity_number, lang) *
    FROM clean_denominations
    WHERE entity_number IS NOT NULL
    ORDER BY type_of_denomination IS DISTINCT FROM '001', line_no)
GROUP BY entity_number
