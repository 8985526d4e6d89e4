-- uses: clean_contacts, delivered_records
FROM clean_contacts
ANTI JOIN delivered_records ON file_name = 'contact.csv' AND number = entity_number
UNION ALL BY NAME
SELECT line_no, number AS entity_number, f['EntityContact'] AS entity_contact, f['ContactType'] AS contact_type,
    f['Value'] AS contact_value
FROM delivered_records WHERE file_name = 'contact.csv'
