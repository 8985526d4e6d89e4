-- uses: filing_maps
SELECT enterprise_number, fiscal_year, reference, a['9087'] AS staff_fte, a['62'] AS payroll, a['70'] AS revenue,
    a['670/3'] AS income_tax, revenue / nullif(staff_fte, 0) AS revenue_per_fte
FROM filing_maps
