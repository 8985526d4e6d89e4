-- uses: clean_enterprises
SELECT DISTINCT ON (enterprise_number) * EXCLUDE (line_no)
FROM clean_enterprises
WHERE enterprise_number IS NOT NULL
ORDER BY line_no
