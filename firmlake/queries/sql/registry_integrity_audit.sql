-- uses: clean_enterprises, clean_establishments, clean_branches
-- uses: clean_denominations, clean_addresses, clean_activities, clean_contacts
WITH everything AS (
    SELECT 'enterprises' AS table_name, * EXCLUDE (line_no) FROM clean_enterprises
    UNION ALL BY NAME SELECT 'establishments' AS table_name, * EXCLUDE (line_no) FROM clean_establishments
    UNION ALL BY NAME SELECT 'branches' AS table_name, * EXCLUDE (line_no) FROM clean_branches
    UNION ALL BY NAME SELECT 'denominations' AS table_name, * EXCLUDE (line_no) FROM clean_denominations
    UNION ALL BY NAME SELECT 'addresses' AS table_name, * EXCLUDE (line_no) FROM clean_addresses
    UNION ALL BY NAME SELECT 'activities' AS table_name, * EXCLUDE (line_no) FROM clean_activities
    UNION ALL BY NAME SELECT 'contacts' AS table_name, * EXCLUDE (line_no) FROM clean_contacts),
judged AS (
    SELECT table_name, e AS content, coalesce(enterprise_number, entity_number) AS number,
        EXISTS (FROM clean_enterprises p WHERE p.enterprise_number = coalesce(e.enterprise_number, e.entity_number))
            OR EXISTS (FROM clean_establishments p WHERE p.establishment_number = e.entity_number) AS has_parent
    FROM everything e)
SELECT table_name, count(has_parent) AS row_count, count(has_parent) - count(number) AS blank_rows,
    count(DISTINCT number) AS distinct_numbers, count(number) FILTER (NOT has_parent) AS orphan_rows,
    count(has_parent) - count(DISTINCT content) AS repeated_rows
FROM unnest(['enterprises', 'establishments', 'branches', 'denominations', 'addresses', 'activities', 'contacts'])
    AS audited(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
