SELECT * REPLACE (nullif(regexp_replace(enterprise_number, '[. \t\r\n]', '', 'g'), '') AS enterprise_number)
FROM branches
