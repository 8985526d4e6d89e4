-- uses: clean_contacts
SELECT entity_number,
    arg_min(contact_value, line_no) FILTER (contact_type = 'TEL') AS tel,
    arg_min(contact_value, line_no) FILTER (contact_type = 'EMAIL') AS email,
    arg_min(contact_value, line_no) FILTER (contact_type = 'WEB') AS web,
    arg_min(contact_value, line_no) FILTER (contact_type = 'FAX') AS fax
FROM clean_contacts
WHERE entity_contact = 'ENT' AND contact_value IS NOT NULL AND entity_number IS NOT NULL
GROUP BY entity_number
