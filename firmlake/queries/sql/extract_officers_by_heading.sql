-- uses: page_rows, page_headings
SELECT enterprise_number, (row_number() OVER (PARTITION BY payload_id ORDER BY row_no))::INT AS position,
    cells[1] AS officer_name, coalesce(cells[2], '') AS officer_role, coalesce(cells[3], '') AS since
FROM page_rows
JOIN (
    SELECT enterprise_number, payload_id, min(next_table) AS table_no
    FROM page_headings
    WHERE regexp_matches(title, 'fonct|mandataire|bestuurder|kwaliteit')
    GROUP BY ALL) USING (payload_id, table_no)
WHERE row_no > 1 AND cells[1] <> ''
