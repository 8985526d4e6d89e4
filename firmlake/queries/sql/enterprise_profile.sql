-- uses: companies, preferred_name, registered_address, main_activity, pivot_contacts, first_labels, sector_labels
SELECT enterprise_number, legal_name, trade_name,
    status, (SELECT description FROM first_labels WHERE category = 'Status' AND code = status) AS status_label,
    juridical_situation,
    (SELECT description FROM first_labels WHERE category = 'JuridicalSituation' AND code = juridical_situation)
        AS situation_label,
    juridical_form,
    (SELECT description FROM first_labels WHERE category = 'JuridicalForm' AND code = juridical_form) AS form_label,
    type_of_enterprise,
    (SELECT description FROM first_labels WHERE category = 'TypeOfEnterprise' AND code = type_of_enterprise)
        AS type_label,
    start_date, zipcode, municipality, street, house_number, box, country,
    nace_code, nace_version, nace_label, tel, email, web, fax
FROM companies
LEFT JOIN preferred_name n ON n.entity_number = enterprise_number
LEFT JOIN registered_address a ON a.entity_number = enterprise_number
LEFT JOIN main_activity m ON m.entity_number = enterprise_number
LEFT JOIN pivot_contacts c ON c.entity_number = enterprise_number
LEFT JOIN sector_labels USING (nace_code)
