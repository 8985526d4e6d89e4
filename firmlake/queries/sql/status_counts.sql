-- uses: acquisition_state
SELECT count(*) AS total_companies, count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'in_progress') AS in_progress, count(*) FILTER (status = 'done') AS done,
    count(*) FILTER (status = 'failed') AS failed, coalesce(sum(filings_count), 0)::BIGINT AS filings_counted,
    round_even(done * 1000 / greatest(total_companies, 1), 0) / 10 AS done_pct
FROM acquisition_state
