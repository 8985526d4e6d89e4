-- uses: page_rows, page_headings
SELECT enterprise_number, (row_number() OVER (PARTITION BY payload_id ORDER BY row_no))::INT AS position,
    cells[1] AS linked_entity, cells[2] AS link_type, coalesce(cells[3], '') AS since,
    nullif(replace(regexp_extract(cells[1], '^(\d{10}|\d{4}\.\d{3}\.\d{3})(\D|$)', 1), '.', ''), '') AS linked_number
FROM page_rows
JOIN (
    SELECT enterprise_number, payload_id, min(next_table) AS table_no
    FROM page_headings
    WHERE regexp_matches(title, 'lien|link|verbinding|relat')
    GROUP BY ALL) USING (payload_id, table_no)
WHERE row_no > 1 AND len(cells) >= 2
