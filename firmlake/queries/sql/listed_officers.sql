-- uses: page_rows
SELECT payload_id, fetched_at, enterprise_number,
    (row_number() OVER (PARTITION BY payload_id ORDER BY place))::INT AS position,
    cells[1] AS officer_name, cells[2] AS officer_role, cells[3] AS since
FROM (
    SELECT * FROM page_rows
    WHERE 'table' IN string_split(table_classes, ' ')
    QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY place) > 1)
JOIN payloads USING (payload_id)
WHERE source_name = 'officers' AND len(cells) >= 3
