-- uses: company_directory, activity_stats, establishment_stats, geo_stats
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total, row_count AS published_count
FROM (
    SELECT 'company_directory', count(*), sum(activity_count) FROM company_directory
    UNION ALL SELECT 'activity_stats', count(*), sum(occurrence_count) FROM activity_stats
    UNION ALL SELECT 'establishment_stats', count(*), sum(establishment_count) FROM establishment_stats
    UNION ALL SELECT 'geo_stats', count(*), sum(company_count) FROM geo_stats
) AS totals(table_name, row_count, total)
