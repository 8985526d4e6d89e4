-- uses: filing_downloads
SELECT file_path, enterprise_number, fiscal_year, reference, payload_id, strlen(body) AS size_bytes,
    len([line FOR line IN regexp_split_to_array(body, '\r?\n') IF regexp_full_match(line, '"([^"]|"")*","([^"]|"")*"')])
        AS entry_count
FROM filing_downloads
WHERE lands
