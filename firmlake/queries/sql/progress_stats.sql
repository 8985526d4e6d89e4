-- uses: status_counts, financial_history
SELECT *, (SELECT count(*) FROM financial_history) AS companies_with_kpis,
    (SELECT count(*) FROM filing_files WHERE file_path LIKE '%.csv') AS stored_files
FROM status_counts
