-- uses: filing_kpis
SELECT DISTINCT ON (enterprise_number, fiscal_year) * FROM filing_kpis ORDER BY reference
