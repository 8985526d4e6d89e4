-- uses: clean_branches, enterprise_profile
SELECT line_no, branch_id, enterprise_number, legal_name AS parent_name, form_label AS parent_form_label, b.start_date
FROM clean_branches b
LEFT JOIN enterprise_profile USING (enterprise_number)
