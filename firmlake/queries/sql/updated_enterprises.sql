-- uses: clean_enterprises, delivered_records
FROM clean_enterprises
ANTI JOIN delivered_records ON file_name = 'enterprise.csv' AND number = enterprise_number
UNION ALL BY NAME
SELECT line_no, number AS enterprise_number, f['Status'] AS status, f['JuridicalSituation'] AS juridical_situation,
    f['TypeOfEnterprise'] AS type_of_enterprise, f['JuridicalForm'] AS juridical_form, f['StartDate'] AS start_date
FROM delivered_records WHERE file_name = 'enterprise.csv'
