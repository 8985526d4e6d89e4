-- uses: page_rows, current_responses
SELECT enterprise_number, (row_number() OVER (PARTITION BY enterprise_number ORDER BY page_no, place))::INT AS position,
    page_no, cells[1] AS published_on, cells[2] AS notice_number, cells[3] AS notice_type,
    concat(if(href LIKE '/%', 'https://gazette.example', ''), href) AS url, position <= 10 AS in_first_ten
FROM (
    SELECT *
    FROM page_rows JOIN current_responses USING (payload_id)
    WHERE source_name = 'publications' AND page_no IN (1, 2, 3)
        AND row_no > 1 AND len(cells) >= 3 AND regexp_matches(cells[1], '[0-9]')
    QUALIFY dense_rank() OVER (PARTITION BY enterprise_number ORDER BY page_no) = page_no)
