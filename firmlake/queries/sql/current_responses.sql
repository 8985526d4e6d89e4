SELECT *, coalesce(http_status = 200 AND body IS NOT NULL, false) AS is_good
FROM payloads
QUALIFY 1 = row_number() OVER (
    PARTITION BY enterprise_number, source_name,
        if(source_name IN ('statutes', 'publications'), page_no, 0),
        if(source_name IN ('filing_csv', 'deposit_pdf', 'statute_pdf'), resource_id, '')
    ORDER BY fetched_at DESC, payload_id DESC)
