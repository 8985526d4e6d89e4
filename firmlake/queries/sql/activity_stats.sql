-- uses: clean_activities, sector_labels
SELECT nace_code, nace_label, count(DISTINCT entity_number) AS entity_count, count(entity_number) AS occurrence_count
FROM clean_activities
LEFT JOIN sector_labels USING (nace_code)
GROUP BY ALL
