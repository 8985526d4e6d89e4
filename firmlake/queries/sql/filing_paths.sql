SELECT *, split_part(file_path, '/', 1) AS enterprise_number, split_part(file_path, '/', 2)::INT AS fiscal_year,
    split_part(file_path, '/', 3)[:-5] AS reference
FROM filing_files
WHERE regexp_full_match(file_path, '[^/]+/[0-9]{4}/[^/]+\.csv')
