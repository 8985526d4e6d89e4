-- uses: search_enterprises, merge_officers, enterprise_documents, financial_history, acquisition_state
WITH typed AS (
    SELECT enterprise_number AS requested FROM search_enterprises
    UNION (SELECT enterprise_number FROM merge_officers ORDER BY scraped_at DESC, enterprise_number LIMIT 10)
    UNION SELECT unnest([' 0200000123 ', '0200.000.123', '0999999999'])),
requests AS (SELECT requested, trim(requested, E' \t\r\n') AS enterprise_number FROM typed)
SELECT requested, d.enterprise_number IS NOT NULL AS is_found, r.enterprise_number, d.* EXCLUDE (enterprise_number),
    years, income, balance, ratios,
    if(is_found, coalesce(s.status, 'not_scraped'), NULL) AS scrape_status,
    if(is_found, coalesce(s.filings_count, 0), NULL) AS filings_count,
    coalesce(officers, []) AS officers,
    coalesce([y FOR y IN years IF y.fiscal_year = 2024][1], years[1]).fiscal_year AS selected_year,
    coalesce([y FOR y IN years IF y.fiscal_year = 2024][1], years[1]).reference AS selected_reference
FROM requests r
LEFT JOIN enterprise_documents d ON d.enterprise_number = r.enterprise_number
LEFT JOIN financial_history h ON h.enterprise_number = r.enterprise_number
LEFT JOIN acquisition_state s ON s.enterprise_number = r.enterprise_number
LEFT JOIN merge_officers o ON o.enterprise_number = r.enterprise_number
