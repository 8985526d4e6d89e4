-- uses: solvency_kpis
SELECT enterprise_number, reference,
    unnest(['revenue', 'revenue', 'gross_margin', 'gross_margin', 'ebitda', 'ebitda']) AS source_node,
    unnest(['gross_margin', 'cost_of_sales', 'ebitda', 'operating_costs', 'net_result', 'taxes_and_other'])
        AS target_node,
    unnest([gross_margin, revenue - gross_margin, ebitda, gross_margin - ebitda, net_result, ebitda - net_result])
        ::DECIMAL(20, 2) AS amount
FROM (SELECT DISTINCT ON (enterprise_number) * FROM solvency_kpis WHERE fiscal_year = 2025 ORDER BY reference)
WHERE revenue <> 0
