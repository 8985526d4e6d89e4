-- uses: clean_establishments, delivered_records
FROM clean_establishments
ANTI JOIN delivered_records ON file_name = 'establishment.csv' AND number = establishment_number
UNION ALL BY NAME
SELECT line_no, number AS establishment_number, f['EnterpriseNumber'] AS enterprise_number
FROM delivered_records WHERE file_name = 'establishment.csv'
