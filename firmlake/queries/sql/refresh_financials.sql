-- uses: financial_history, filing_paths
SELECT * REPLACE (
    if(enterprise_number IN (SELECT enterprise_number FROM filing_paths WHERE stored_at >= '2026-09-01 00:00:00+00'),
        last_updated, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS last_updated)
FROM financial_history
