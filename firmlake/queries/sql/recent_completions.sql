-- uses: acquisition_state, primary_names
SELECT (row_number() OVER (ORDER BY updated_at DESC, enterprise_number))::INT AS position, enterprise_number,
    left(coalesce(primary_name, ''), 45) AS short_name, filings_count, updated_at
FROM acquisition_state
LEFT JOIN primary_names USING (enterprise_number)
WHERE status = 'done'
QUALIFY position <= 8
