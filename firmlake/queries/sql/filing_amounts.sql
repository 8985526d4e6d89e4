-- uses: filing_maps
SELECT enterprise_number, fiscal_year, reference,
    coalesce(t['Accounting period start date'], '') AS period_start,
    coalesce(t['Accounting period end date'], '') AS period_end,
    coalesce(t['Entity name'], '') AS entity_name, coalesce(t['Model code'], '') AS model_code,
    nullif(a['70'], 0) AS revenue, nullif(a['60'], 0) AS purchases, nullif(a['71'], 0) AS stock_change,
    (revenue - coalesce(purchases, 0) + coalesce(stock_change, 0))::DECIMAL(20, 2) AS gross_margin,
    nullif(a['9901'], 0) AS ebit, (ebit + coalesce(a['630'], 0))::DECIMAL(20, 2) AS ebitda,
    nullif(a['9904'], 0) AS net_result, nullif(coalesce(a['54/58'], a['54'], a['5']), 0) AS cash,
    nullif(coalesce(a['17'], 0) + coalesce(a['43'], 0), 0)::DECIMAL(20, 2) AS financial_debt,
    nullif(coalesce(a['10/15'], a['10']), 0) AS equity, nullif(a['100'], 0) AS capital,
    nullif(a['9906'], 0) AS account_9906
FROM filing_maps
