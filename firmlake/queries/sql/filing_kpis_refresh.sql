-- uses: filing_amounts
SELECT * EXCLUDE (stock_change),
    round_even(net_result * 1000000 / (revenue * 100), 0) / 100 + 0 AS net_margin_pct,
    round_even(nullif(gross_margin, 0) * 1000000 / (revenue * 100), 0) / 100 + 0 AS gross_margin_pct,
    round_even(nullif(ebitda, 0) * 1000000 / (revenue * 100), 0) / 100 + 0 AS ebitda_margin_pct,
    round_even(net_result * 1000000 / (equity * 100), 0) / 100 + 0 AS roe_pct,
    round_even(financial_debt * 1000000 / (equity * 100), 0) / 100 + 0 AS debt_ratio_pct,
    round_even(cash * 1000000 / (financial_debt * 100), 0) / 10000 + 0 AS liquidity
FROM filing_amounts
