WITH cut AS (
    SELECT *,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM extract_lines)
SELECT file_name, line_no, fields, first(fields) OVER file AS header
FROM cut
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY row_number() OVER file > 1 AND trim(line_text, E' \t\r\n') <> ''
