-- uses: enterprise_profile, clean_establishments, clean_activities
SELECT p.*, establishment_count, activity_count, distinct_activity_count
FROM enterprise_profile p
LEFT JOIN (
    SELECT enterprise_number, count(establishment_number) AS establishment_count
    FROM clean_establishments GROUP BY ALL) USING (enterprise_number)
LEFT JOIN (
    SELECT entity_number, count(nace_code) AS activity_count, count(DISTINCT nace_code) AS distinct_activity_count
    FROM clean_activities GROUP BY ALL) ON entity_number = enterprise_number
