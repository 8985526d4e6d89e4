-- uses: extract_statutes, current_responses
SELECT s.enterprise_number, position, document_id, deed_date, title,
    s.enterprise_number || '_' || coalesce(replace(deed_date, '-', ''), 'unknown') || '_' || document_id || '.pdf'
        AS file_name,
    body IS NOT NULL AS is_stored, strlen(body) AS size_bytes
FROM extract_statutes s
LEFT JOIN current_responses r
    ON source_name = 'statute_pdf' AND is_good AND (contains(content_type, 'pdf') OR strlen(body) >= 1000)
    AND r.enterprise_number = s.enterprise_number AND resource_id = document_id
