-- uses: missing_filings, current_responses
SELECT m.*, payload_id, http_status, body, coalesce(is_good, false) AS lands
FROM missing_filings m
LEFT JOIN current_responses r
    ON source_name = 'filing_csv' AND r.enterprise_number = m.enterprise_number AND resource_id = deposit_id
