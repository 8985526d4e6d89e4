-- uses: typed_names
SELECT entity_number,
    max(denomination) FILTER (type_of_denomination = '001') AS legal_name,
    max(denomination) FILTER (type_of_denomination = '002') AS trade_name
FROM typed_names
WHERE entity_number IS NOT NULL AND type_of_denomination IN ('001', '002')
GROUP BY entity_number
