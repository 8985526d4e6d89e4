-- uses: extract_deposits, current_responses
SELECT d.enterprise_number, position, deposit_id,
    listed_number || '_' || period_end_year || '_' || reference || '.pdf' AS file_name,
    file_name IS NOT NULL AND body IS NOT NULL AS is_stored, if(is_stored, strlen(body), NULL) AS size_bytes
FROM extract_deposits d
LEFT JOIN current_responses r
    ON source_name = 'deposit_pdf' AND is_good
    AND r.enterprise_number = d.enterprise_number AND resource_id = deposit_id
