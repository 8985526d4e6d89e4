-- uses: page_tags
WITH placed AS (
    SELECT *,
        arg_max(classes, place) FILTER (tag = 'table') OVER page AS table_classes,
        max(if(tag IN ('tr', '/tr', '/table'), {'at': place, 'tag': tag}, NULL)) OVER page AS row_mark,
        max(if(tag IN ('td', '/td', 'th', 'tr', '/tr'), {'at': place, 'tag': tag}, NULL)) OVER page AS cell_mark
    FROM page_tags
    WINDOW page AS (PARTITION BY payload_id ORDER BY place)),
stretches AS (
    SELECT payload_id, table_no, table_classes, row_mark, cell_mark, string_agg(run, '' ORDER BY place) AS content,
        arg_min(href, place) FILTER (tag = 'a') AS href
    FROM placed
    WHERE row_mark.tag = 'tr'
    GROUP BY ALL)
SELECT payload_id, table_no, table_classes, row_mark['at'] AS place,
    row_number() OVER (PARTITION BY payload_id, table_no ORDER BY row_mark) AS row_no,
    coalesce(list(content ORDER BY cell_mark) FILTER (cell_mark.tag = 'td'), []) AS cells,
    arg_min(href, cell_mark['at']) AS href
FROM stretches
GROUP BY payload_id, table_no, table_classes, row_mark
