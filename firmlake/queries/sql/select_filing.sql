-- uses: filing_kpis
SELECT DISTINCT ON (enterprise_number) * FROM filing_kpis ORDER BY fiscal_year DESC, reference
