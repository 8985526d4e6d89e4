-- uses: clean_establishments, normalize_start_dates, address_lines
SELECT enterprise_number,
    (row_number() OVER (PARTITION BY enterprise_number ORDER BY start_day DESC NULLS LAST, line_no))::INT AS position,
    establishment_number, coalesce(postal_line, 'N/A') AS address_line, start_date, position <= 20 AS on_first_page,
    greatest(count(*) OVER (PARTITION BY enterprise_number) - 20, 0) AS remaining_count
FROM clean_establishments
JOIN normalize_start_dates USING (line_no)
LEFT JOIN address_lines ON entity_number = establishment_number
WHERE source_table = 'establishments' AND enterprise_number IS NOT NULL
