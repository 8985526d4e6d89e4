-- uses: listed_deposits
SELECT payload_id, fetched_at, enterprise_number, position, deposit_id, year_text::INT AS fiscal_year,
    coalesce(d.reference, deposit_id) AS reference,
    enterprise_number || '/' || year_text || '/' || coalesce(d.reference, deposit_id) || '.csv' AS file_path
FROM (
    SELECT *, if(coalesce(period_end_year, '') IN ('', '0'), period_end_date[:4], period_end_year) AS year_text
    FROM listed_deposits) d
WHERE regexp_full_match(year_text, '[0-9]{4}') AND year_text >= '2021' AND NOT migrated
    AND coalesce(d.reference, deposit_id) IS NOT NULL
