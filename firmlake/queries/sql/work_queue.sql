-- uses: acquisition_state, primary_names
SELECT enterprise_number, if(status = 'done', 'refresh', 'acquire') AS queue_name, status, filings_count,
    coalesce(primary_name, '') AS primary_name
FROM acquisition_state
LEFT JOIN primary_names USING (enterprise_number)
WHERE status <> 'in_progress'
