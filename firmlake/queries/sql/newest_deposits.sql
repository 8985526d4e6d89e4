-- uses: extract_deposits
SELECT enterprise_number,
    (row_number() OVER (company ORDER BY period_end_date DESC NULLS LAST, deposit_date DESC NULLS LAST, position))::INT
        AS recency,
    deposit_id, reference, period_end_date, deposit_date, greatest(count(*) OVER company - 10, 0) AS remaining_count
FROM extract_deposits
WINDOW company AS (PARTITION BY enterprise_number)
QUALIFY recency <= 10
