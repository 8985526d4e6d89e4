-- uses: solvency_kpis
SELECT enterprise_number, fiscal_year, reference, revenue, net_debt,
    round_even(gross_margin * 100000 / nullif(revenue * 100, 0), 0) / 10 + 0 AS gross_margin_pct,
    round_even(ebitda * 100000 / nullif(revenue * 100, 0), 0) / 10 + 0 AS ebitda_margin_pct,
    round_even(net_result * 100000 / nullif(revenue * 100, 0), 0) / 10 + 0 AS net_margin_pct,
    previous_year,
    round_even((nullif(revenue, 0) - earlier) * 100000 / nullif(earlier * 100, 0), 0) / 10 + 0 AS revenue_growth_pct
FROM (
    SELECT *, lag(fiscal_year) OVER years AS previous_year, lag(revenue) OVER years AS earlier
    FROM (SELECT DISTINCT ON (enterprise_number, fiscal_year) * FROM solvency_kpis ORDER BY reference)
    WINDOW years AS (PARTITION BY enterprise_number ORDER BY fiscal_year))
