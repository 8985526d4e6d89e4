-- uses: lodging_cohort, filing_paths, filing_maps, missing_filings
SELECT enterprise_number, fiscal_year, coalesce(files, 0) AS stored_filings, coalesce(missing, 0) AS missing_count,
    CASE
        WHEN most_amounts > 0 THEN 'figures' WHEN most_amounts = 0 THEN 'no_amounts' WHEN files > 0 THEN 'unreadable'
        WHEN missing > 0 THEN 'to_fetch' ELSE 'none' END AS coverage
FROM (SELECT enterprise_number, unnest([2021, 2022, 2023, 2024, 2025]) AS fiscal_year FROM lodging_cohort)
LEFT JOIN (
    SELECT enterprise_number, fiscal_year, count(*) AS files, max(len(amounts)) AS most_amounts
    FROM filing_paths LEFT JOIN filing_maps USING (enterprise_number, fiscal_year, reference)
    GROUP BY ALL) USING (enterprise_number, fiscal_year)
LEFT JOIN (SELECT enterprise_number, fiscal_year, count(*) AS missing FROM missing_filings GROUP BY ALL)
    USING (enterprise_number, fiscal_year)
