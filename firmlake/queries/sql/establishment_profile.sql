-- uses: clean_establishments, enterprise_profile, preferred_name, registered_address
SELECT line_no, establishment_number, enterprise_number, p.legal_name AS parent_name,
    p.form_label AS parent_form_label, e.start_date, n.legal_name AS establishment_name,
    a.zipcode, a.municipality, a.street, a.house_number, a.country
FROM clean_establishments e
LEFT JOIN enterprise_profile p USING (enterprise_number)
LEFT JOIN preferred_name n ON n.entity_number = establishment_number
LEFT JOIN registered_address a ON a.entity_number = establishment_number
