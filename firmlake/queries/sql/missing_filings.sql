-- uses: eligible_deposits
SELECT DISTINCT ON (file_path) file_path, enterprise_number, fiscal_year, reference, deposit_id
FROM eligible_deposits ANTI JOIN filing_files USING (file_path)
ORDER BY position
