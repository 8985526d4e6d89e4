-- uses: page_rows, current_responses
SELECT enterprise_number, (row_number() OVER (PARTITION BY payload_id ORDER BY place))::INT AS position,
    cells[1] AS year_text, cells[2] AS language_text, cells[3] AS deposit_date, coalesce(cells[4], '') AS model_code,
    true AS has_pdf, false AS has_csv
FROM page_rows JOIN current_responses USING (payload_id)
WHERE source_name = 'accounts_html' AND row_no > 1 AND len(cells) >= 3 AND model_code NOT ILIKE 'mc%'
QUALIFY table_no = min(table_no) OVER (PARTITION BY payload_id)
