-- uses: companies
SELECT enterprise_number, juridical_form
FROM companies
WHERE status = 'AC' AND coalesce(juridical_form, '') NOT IN ('009', '017', '018', '025', '026', '027', '051', '052')
