-- uses: acquisition_state, usable_listings, detect_new_deposits, land_filings, financial_history
WITH done AS (FROM acquisition_state WHERE status = 'done'),
landed AS (FROM land_filings SEMI JOIN detect_new_deposits USING (enterprise_number)),
afterwards AS (
    SELECT enterprise_number FROM financial_history UNION SELECT enterprise_number FROM landed WHERE entry_count > 0)
SELECT (SELECT count(*) FROM done) AS done_companies,
    (SELECT count(*) FROM done ANTI JOIN usable_listings USING (enterprise_number)) AS listing_errors,
    (SELECT count(*) FROM detect_new_deposits) AS changed_companies,
    (SELECT count(*) FROM landed) AS files_landed,
    (SELECT count(*) FROM detect_new_deposits SEMI JOIN afterwards USING (enterprise_number)) AS recomputed_companies,
    (SELECT count(*) FROM detect_new_deposits ANTI JOIN afterwards USING (enterprise_number)) AS skipped_companies,
    (SELECT count(*) FROM afterwards) AS history_companies
