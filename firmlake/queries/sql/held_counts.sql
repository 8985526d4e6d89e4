-- uses: eligible_deposits, land_filings
SELECT enterprise_number, count(*)::INT AS held_count
FROM eligible_deposits
WHERE file_path IN (SELECT file_path FROM filing_files UNION SELECT file_path FROM land_filings)
GROUP BY enterprise_number
