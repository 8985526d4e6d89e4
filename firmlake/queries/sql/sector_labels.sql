-- uses: first_labels
SELECT DISTINCT ON (code) code AS nace_code, description AS nace_label
FROM first_labels
WHERE category IN ('Nace2025', 'Nace2008', 'Nace2003')
ORDER BY category DESC
