-- uses: legal_info, name_in_language, address_lines, main_activity, first_labels
SELECT enterprise_number, coalesce(name_fr, 'N/A') AS name_fr, coalesce(name_nl, 'N/A') AS name_nl,
    formatted_number, vat_number, coalesce(postal_line, 'N/A') AS address_line,
    coalesce(nace_code, 'N/A') || ' — '
        || if(m.entity_number IS NULL, 'N/A', coalesce(description, concat('[', activity_group, ']'))) AS main_activity,
    start_date, status_label
FROM legal_info
LEFT JOIN name_in_language n ON n.entity_number = enterprise_number
LEFT JOIN address_lines a ON a.entity_number = enterprise_number
LEFT JOIN main_activity m ON m.entity_number = enterprise_number
LEFT JOIN first_labels ON category = 'ActivityGroup' AND code = trim(activity_group, E' \t\r\n')
