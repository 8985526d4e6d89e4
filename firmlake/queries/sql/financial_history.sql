-- uses: filing_kpis
SELECT enterprise_number, TIMESTAMPTZ '2027-01-01 06:00:00+00' AS last_updated,
    list(struct_pack(fiscal_year, reference, period_start, period_end, entity_name, model_code)
        ORDER BY fiscal_year DESC, reference) AS years,
    list(struct_pack(revenue, purchases, stock_change, gross_margin, ebit, ebitda, net_result)
        ORDER BY fiscal_year DESC, reference) AS income,
    list(struct_pack(cash, financial_debt, equity, capital, account_9906)
        ORDER BY fiscal_year DESC, reference) AS balance,
    list(struct_pack(net_margin_pct, gross_margin_pct, ebitda_margin_pct, roe_pct, debt_ratio_pct, liquidity)
        ORDER BY fiscal_year DESC, reference) AS ratios
FROM filing_kpis
GROUP BY enterprise_number
