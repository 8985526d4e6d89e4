-- uses: page_tags, current_responses
-- Every element of a company's page that can head a table, with its text and that table's number.
WITH tags AS (
    SELECT enterprise_number, t.*,
        sum(CASE tag WHEN 'div' THEN 1 WHEN '/div' THEN -1 ELSE 0 END) OVER (PARTITION BY payload_id ORDER BY place)
            AS depth
    FROM page_tags t JOIN current_responses USING (payload_id)
    WHERE source_name = 'company_page'),
elements AS (
    SELECT *, (
        SELECT min(e.place) FROM tags e
        WHERE e.payload_id = s.payload_id AND e.place > s.place AND CASE
            WHEN s.tag IN ('td', 'th') THEN e.tag IN ('td', '/td', 'th', '/th', 'tr', '/tr', '/table')
            WHEN s.tag = 'div' THEN e.depth < s.depth
            ELSE e.tag = '/' || s.tag END) AS ends
    FROM tags s
    WHERE tag IN ('h2', 'h3', 'caption', 'th', 'div', 'td'))
SELECT e.enterprise_number, e.payload_id, e.place, e.table_no + 1 AS next_table,
    lower(string_agg(t.run, '' ORDER BY t.place)) AS title
FROM elements e
JOIN tags t ON t.payload_id = e.payload_id AND t.place >= e.place AND t.place < coalesce(e.ends, t.place + 1)
GROUP BY ALL
