-- uses: companies, clean_establishments, extract_deposits, extract_statutes, extract_publications
-- uses: extract_officers_by_heading, extract_entity_links
WITH written (enterprise_number, event_type, written_date, detail) AS (
    SELECT enterprise_number, 'start', start_date, juridical_form FROM companies
    UNION ALL SELECT enterprise_number, 'establishment', start_date, establishment_number FROM clean_establishments
    UNION ALL SELECT enterprise_number, 'deposit', deposit_date, reference FROM extract_deposits
    UNION ALL SELECT enterprise_number, 'deed', deed_date, document_id FROM extract_statutes
    UNION ALL SELECT enterprise_number, 'notice', published_on, notice_number FROM extract_publications
    UNION ALL SELECT enterprise_number, 'officer', since, officer_name FROM extract_officers_by_heading
    UNION ALL SELECT enterprise_number, 'link', since, linked_entity FROM extract_entity_links),
dated AS (
    SELECT DISTINCT enterprise_number, try_cast(iso AS DATE) AS event_date, event_type, coalesce(detail, '') AS detail
    FROM (
        SELECT *, regexp_replace(trim(written_date, E' \t\r\n'), '^(\d\d)-(\d\d)-(\d{4})$', '\3-\2-\1') AS iso
        FROM written SEMI JOIN companies USING (enterprise_number))
    WHERE regexp_full_match(iso, '\d{4}-\d\d-\d\d') AND iso >= '0001' AND event_date IS NOT NULL)
SELECT enterprise_number, (row_number() OVER in_order)::INT AS position, event_date, event_type, detail,
    (event_date - lag(event_date) OVER in_order)::INT AS days_since_previous,
    event_date < max(event_date) FILTER (event_type = 'start') OVER (PARTITION BY enterprise_number) AS before_start
FROM dated
WINDOW in_order AS (PARTITION BY enterprise_number ORDER BY event_date, event_type, detail)
