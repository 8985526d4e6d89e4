-- uses: enterprise_profile, establishment_profile, all_activities, branch_profile
SELECT 'enterprise_profile' AS table_name, count(*) AS row_count, count(legal_name) AS named_rows,
    count(form_label) AS labelled_rows
FROM enterprise_profile
UNION ALL
SELECT 'establishment_profile', count(*), count(parent_name), count(parent_form_label) FROM establishment_profile
UNION ALL
SELECT 'all_activities', count(*), count(company_name), count(nace_label) FROM all_activities
UNION ALL
SELECT 'branch_profile', count(*), count(parent_name), count(parent_form_label) FROM branch_profile
