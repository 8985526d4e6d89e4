-- uses: enterprise_documents, financial_history, acquisition_state
SELECT d.*, years, income, balance, ratios, coalesce(s.status, 'not_scraped') AS scrape_status,
    coalesce(filings_count, 0) AS filings_count
FROM enterprise_documents d
LEFT JOIN financial_history USING (enterprise_number)
LEFT JOIN acquisition_state s USING (enterprise_number)
