-- uses: filing_maps
SELECT enterprise_number, fiscal_year, reference,
    t['Accounting period start date'] AS period_start, t['Accounting period end date'] AS period_end,
    t['Entity name'] AS entity_name, t['Model code'] AS model_code, t['Language'] AS filing_language,
    a['70'] AS account_70, a['9904'] AS account_9904, a['10/15'] AS account_10_15, a['20/58'] AS account_20_58, amounts
FROM filing_maps
