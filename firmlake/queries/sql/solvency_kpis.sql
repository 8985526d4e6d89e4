-- uses: filing_maps
SELECT enterprise_number, fiscal_year, reference, t['Entity name'] AS entity_name,
    t['Accounting period end date'] AS period_end,
    coalesce(a['70'], 0) AS revenue, (revenue - coalesce(a['60'], 0))::DECIMAL(20, 2) AS gross_margin,
    coalesce(a['9901'], 0) AS ebit, (ebit + coalesce(a['630'], 0))::DECIMAL(20, 2) AS ebitda,
    coalesce(a['9904'], 0) AS net_result, coalesce(a['54/58'], 0) AS cash,
    (coalesce(a['17'], 0) + coalesce(a['43'], 0))::DECIMAL(20, 2) AS financial_debt,
    (financial_debt - cash)::DECIMAL(20, 2) AS net_debt,
    coalesce(a['10/15'], 0) AS equity, coalesce(a['20/58'], 0) AS total_assets,
    round_even(gross_margin * 1000000 / nullif(revenue * 100, 0), 0) / 100 + 0 AS gross_margin_pct,
    round_even(ebitda * 1000000 / nullif(revenue * 100, 0), 0) / 100 + 0 AS ebitda_margin_pct,
    round_even(net_result * 1000000 / nullif(revenue * 100, 0), 0) / 100 + 0 AS net_margin_pct,
    round_even(equity * 1000000 / nullif(total_assets * 100, 0), 0) / 100 + 0 AS autonomy_pct
FROM filing_maps
