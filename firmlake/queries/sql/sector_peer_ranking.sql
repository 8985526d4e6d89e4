-- uses: yearly_kpis, enterprise_profile
SELECT enterprise_number, fiscal_year, nace_code, roe_pct, count(*) OVER peers AS peer_count,
    rank() OVER (peers ORDER BY roe_pct DESC) AS roe_rank,
    (rank() OVER (peers ORDER BY roe_pct) - 1) / count(*) OVER peers AS share_below,
    median(roe_pct) OVER peers AS peer_median_roe_pct
FROM yearly_kpis
JOIN enterprise_profile USING (enterprise_number)
WHERE equity > 0 AND nace_code IS NOT NULL
WINDOW peers AS (PARTITION BY nace_code, fiscal_year)
