-- uses: lodging_cohort, select_filing, filing_kpis
SELECT enterprise_number, primary_name,
    (SELECT count(*) FROM filing_kpis k WHERE k.enterprise_number = c.enterprise_number) AS filing_count,
    fiscal_year, reference, revenue, net_result, net_margin_pct, roe_pct, debt_ratio_pct
FROM lodging_cohort c
LEFT JOIN select_filing USING (enterprise_number)
