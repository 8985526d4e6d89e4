-- uses: companies, dedup_activities
SELECT enterprise_number,
    coalesce(list(item ORDER BY position) FILTER (classification = 'MAIN'), []) AS main_activities,
    coalesce(list(item ORDER BY position) FILTER (classification <> 'MAIN'), [])[:3] AS other_activities,
    greatest(count(*) FILTER (classification <> 'MAIN') - 3, 0) AS hidden_count
FROM companies
LEFT JOIN (
    SELECT *, struct_pack(nace_code, nace_version, label := if(nace_label = '', nace_code, nace_label)) AS item
    FROM dedup_activities) ON entity_number = enterprise_number
GROUP BY enterprise_number
