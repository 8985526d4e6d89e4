WITH dates AS (
    SELECT *, trim(start_date, E' \t\r\n') AS bare
    FROM (
        SELECT 'enterprises' AS source_table, line_no, start_date FROM enterprises
        UNION ALL SELECT 'establishments', line_no, start_date FROM establishments
        UNION ALL SELECT 'branches', line_no, start_date FROM branches))
SELECT source_table, line_no,
    CASE
        WHEN regexp_full_match(bare, '\d\d-\d\d-\d{4}') THEN regexp_replace(bare, '(..)-(..)-(....)', '\3-\2-\1')
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN bare
        ELSE coalesce(start_date, '')
    END AS start_date_text,
    CASE WHEN regexp_full_match(start_date_text, '\d{4}-\d\d-\d\d') AND start_date_text >= '0001'
        THEN try_cast(start_date_text AS DATE) END AS start_day
FROM dates
