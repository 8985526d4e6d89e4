-- uses: extract_records
SELECT line_no, regexp_replace(fields[list_position(header, 'EntityNumber')], '[. \t\r\n]', '', 'g') AS entity_number,
    coalesce(fields[list_position(header, 'Language')], '') AS lang,
    coalesce(fields[list_position(header, 'TypeOfDenomination')], '') AS type_of_denomination,
    coalesce(fields[list_position(header, 'Denomination')], '') AS denomination
FROM extract_records
WHERE file_name = 'denomination.csv' AND len(fields) <= len(header) AND entity_number <> ''
