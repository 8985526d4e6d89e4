-- uses: filing_amounts
-- Whole numbers are divided, so that an exact half is still one as a double.
SELECT *,
    round_even(coalesce(net_result, 0) * 1000000 / (revenue * 100), 0) / 100 + 0 AS net_margin_pct,
    round_even(gross_margin * 1000000 / (revenue * 100), 0) / 100 + 0 AS gross_margin_pct,
    round_even(nullif(ebitda, 0) * 1000000 / (revenue * 100), 0) / 100 + 0 AS ebitda_margin_pct,
    round_even(coalesce(net_result, 0) * 1000000 / (equity * 100), 0) / 100 + 0 AS roe_pct,
    round_even(coalesce(financial_debt, 0) * 1000000 / (equity * 100), 0) / 100 + 0 AS debt_ratio_pct,
    round_even(coalesce(cash, 0) * 100000 / (financial_debt * 100), 0) / 1000 + 0 AS liquidity
FROM filing_amounts
