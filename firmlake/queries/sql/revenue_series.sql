-- uses: filing_kpis
SELECT enterprise_number,
    (row_number() OVER (PARTITION BY enterprise_number ORDER BY fiscal_year, reference))::INT AS position,
    fiscal_year, reference, coalesce(k.revenue, account_9906) AS revenue, net_result, k.revenue IS NULL AS from_fallback
FROM filing_kpis k
WHERE coalesce(k.revenue, account_9906) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY enterprise_number) >= 2
