-- uses: json_list_elements
SELECT enterprise_number, position, coalesce(e ->> 'exerciseYear', e ->> 'year', '') AS year_text,
    coalesce(e ->> 'language', e ->> 'lang', '') AS language_text, coalesce(e ->> 'modelCode', '') AS model_code,
    coalesce(e ->> 'depositDate', '') AS deposit_date, coalesce(e ->> 'pdfUrl', '') AS pdf_url,
    coalesce(e ->> 'csvUrl', '') AS csv_url, pdf_url <> '' AS has_pdf, csv_url <> '' AS has_csv
FROM json_list_elements
WHERE source_name = 'accounts_json' AND model_code NOT ILIKE 'mc%'
