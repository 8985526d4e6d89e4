SELECT table_name, row_count,
    (SELECT count(*)::INT FROM information_schema.columns c WHERE c.table_name = sizes.table_name) AS column_count
FROM (
    SELECT 'enterprises', count(*) FROM enterprises
    UNION ALL SELECT 'establishments', count(*) FROM establishments
    UNION ALL SELECT 'branches', count(*) FROM branches
    UNION ALL SELECT 'denominations', count(*) FROM denominations
    UNION ALL SELECT 'addresses', count(*) FROM addresses
    UNION ALL SELECT 'activities', count(*) FROM activities
    UNION ALL SELECT 'contacts', count(*) FROM contacts
    UNION ALL SELECT 'code_labels', count(*) FROM code_labels
) AS sizes(table_name, row_count)
