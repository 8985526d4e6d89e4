-- uses: clean_contacts
SELECT entity_number AS enterprise_number,
    list(contact_value ORDER BY line_no) FILTER (contact_type = 'TEL') AS phones,
    list(contact_value ORDER BY line_no) FILTER (contact_type = 'FAX') AS faxes,
    list(contact_value ORDER BY line_no) FILTER (contact_type = 'EMAIL') AS emails,
    list(contact_value ORDER BY line_no) FILTER (contact_type = 'WEB') AS websites
FROM clean_contacts
WHERE contact_value IS NOT NULL
GROUP BY entity_number
