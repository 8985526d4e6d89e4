-- uses: clean_activities
SELECT DISTINCT ON (entity_number) entity_number, nace_code, nace_version, activity_group
FROM clean_activities
WHERE classification = 'MAIN' AND entity_number IS NOT NULL
ORDER BY nace_version DESC NULLS LAST, line_no
