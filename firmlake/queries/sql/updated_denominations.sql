-- uses: clean_denominations, delivered_records
FROM clean_denominations
ANTI JOIN delivered_records ON file_name = 'denomination.csv' AND number = entity_number
UNION ALL BY NAME
SELECT line_no, number AS entity_number, f['Language'] AS lang, f['TypeOfDenomination'] AS type_of_denomination,
    f['Denomination'] AS denomination
FROM delivered_records WHERE file_name = 'denomination.csv'
