-- uses: acquisition_state, usable_listings, filing_downloads, held_counts
WITH outcomes AS (
    SELECT enterprise_number, status AS previous_status, filings_count, count(*) FILTER (lands) AS files_landed,
        list(reference) FILTER (NOT lands AND http_status IS DISTINCT FROM 429) AS failures,
        if(enterprise_number NOT IN (FROM usable_listings), 'no usable deposit listing',
            len(failures) || ' download(s) failed, among them ' || list_min(failures)) AS problem
    FROM acquisition_state
    LEFT JOIN filing_downloads USING (enterprise_number)
    WHERE status IN ('pending', 'failed')
    GROUP BY enterprise_number, status, filings_count)
SELECT enterprise_number, previous_status, if(problem IS NULL, 'done', 'failed') AS status,
    if(problem IS NULL, coalesce(held_count, 0), filings_count) AS filings_count, files_landed, problem AS error_text
FROM outcomes
LEFT JOIN held_counts USING (enterprise_number)
