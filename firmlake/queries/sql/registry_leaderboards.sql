-- uses: activity_stats, geo_stats, establishment_stats
SELECT board,
    (row_number() OVER (PARTITION BY board ORDER BY item_count DESC, item_key, label NULLS LAST))::INT AS position,
    item_key, label, item_count
FROM (
    SELECT 'sectors', 20, nace_code, left(coalesce(nace_label, nace_code), 50), entity_count FROM activity_stats
    UNION ALL SELECT 'municipalities', 15, zipcode, municipality, company_count FROM geo_stats
    UNION ALL SELECT 'companies', 10, enterprise_number, parent_name, establishment_count FROM establishment_stats
) AS items(board, places, item_key, label, item_count)
WHERE item_key IS NOT NULL
QUALIFY position <= places
