-- uses: extract_accounts, extract_accounts_html
SELECT DISTINCT ON (enterprise_number, year_text)
    enterprise_number, year_text, origin, language_text, model_code, deposit_date, has_pdf, has_csv,
    CASE WHEN origin = 'json' AND has_pdf AND year_text <> ''
        THEN 'pdfs/' || enterprise_number || '/' || year_text || '.pdf' END AS pdf_path,
    CASE WHEN has_csv AND regexp_full_match(year_text, '[0-9]{4}') AND year_text >= '2021'
        THEN 'csvs/' || enterprise_number || '/' || year_text || '.csv' END AS csv_path
FROM (
    SELECT *, 'json' AS origin FROM extract_accounts
    UNION ALL BY NAME
    SELECT *, 'html' AS origin FROM extract_accounts_html ANTI JOIN extract_accounts USING (enterprise_number))
ORDER BY upper(language_text) <> 'FR', upper(language_text) <> 'NL', position
