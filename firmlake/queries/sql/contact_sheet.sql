-- uses: companies, contact_lists, address_lines
SELECT enterprise_number, coalesce(array_to_string(COLUMNS(['phones', 'faxes', 'emails', 'websites']), ', '), '—'),
    coalesce(postal_line, 'N/A') AS address_line
FROM companies
LEFT JOIN contact_lists USING (enterprise_number)
LEFT JOIN address_lines ON entity_number = enterprise_number
