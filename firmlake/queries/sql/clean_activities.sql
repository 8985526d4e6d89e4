SELECT * REPLACE (nullif(regexp_replace(entity_number, '[. \t\r\n]', '', 'g'), '') AS entity_number)
FROM activities
