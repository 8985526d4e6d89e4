-- uses: filing_paths
SELECT file_path, enterprise_number, fiscal_year, reference,
    if(stored_at < TIMESTAMPTZ '2026-09-01 00:00:00+00', 1, 2) AS load_no,
    coalesce(strlen(body), 0) AS size_bytes, coalesce(body, '') AS body
FROM filing_paths
