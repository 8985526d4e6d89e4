-- uses: companies, first_labels
SELECT enterprise_number,
    regexp_replace(enterprise_number, '^(.{4})(.{3})(.{3})$', '\1.\2.\3') AS formatted_number,
    'BE ' || formatted_number AS vat_number,
    if(enterprise_number LIKE '0%', enterprise_number[2:], enterprise_number) AS public_key,
    coalesce(f.description, concat('[', juridical_form, ']')) AS form_label,
    coalesce(j.description, concat('[', juridical_situation, ']')) AS situation_label,
    coalesce(t.description, concat('[', type_of_enterprise, ']')) AS type_label,
    coalesce(s.description, concat('[', status, ']')) AS status_label,
    coalesce(start_date, 'N/A') AS start_date
FROM companies
LEFT JOIN first_labels f ON f.category = 'JuridicalForm' AND f.code = trim(juridical_form, E' \t\r\n')
LEFT JOIN first_labels j ON j.category = 'JuridicalSituation' AND j.code = trim(juridical_situation, E' \t\r\n')
LEFT JOIN first_labels t ON t.category = 'TypeOfEnterprise' AND t.code = trim(type_of_enterprise, E' \t\r\n')
LEFT JOIN first_labels s ON s.category = 'Status' AND s.code = trim(status, E' \t\r\n')
