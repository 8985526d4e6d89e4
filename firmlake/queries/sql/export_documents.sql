-- uses: company_directory
SELECT coalesce(COLUMNS(lambda name: name NOT LIKE '%_count'), ''), COLUMNS('_count$')
FROM company_directory
