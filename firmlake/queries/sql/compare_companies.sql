-- uses: yearly_kpis
SELECT enterprise_number, metric,
    max(cell) FILTER (fiscal_year = 2021) AS y2021, max(cell) FILTER (fiscal_year = 2022) AS y2022,
    max(cell) FILTER (fiscal_year = 2023) AS y2023, max(cell) FILTER (fiscal_year = 2024) AS y2024,
    max(cell) FILTER (fiscal_year = 2025) AS y2025
FROM (
    SELECT *, unnest(['revenue_millions', 'net_result_millions', 'net_margin_pct']) AS metric,
        unnest([revenue / 1000000, net_result / 1000000,
            round_even(coalesce(net_result, 0) * 100000 / (revenue * 100), 0) / 10 + 0]) AS cell
    FROM yearly_kpis
    WHERE fiscal_year BETWEEN 2021 AND 2025)
GROUP BY ALL
