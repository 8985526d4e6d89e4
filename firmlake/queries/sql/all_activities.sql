-- uses: clean_activities, enterprise_profile, sector_labels
SELECT line_no, entity_number, legal_name AS company_name, activity_group, a.nace_version, a.nace_code,
    l.nace_label, classification
FROM clean_activities a
LEFT JOIN sector_labels l USING (nace_code)
LEFT JOIN enterprise_profile ON enterprise_number = entity_number
