SELECT * REPLACE (
    nullif(regexp_replace(establishment_number, '[. \t\r\n]', '', 'g'), '') AS establishment_number,
    nullif(regexp_replace(enterprise_number, '[. \t\r\n]', '', 'g'), '') AS enterprise_number)
FROM establishments
