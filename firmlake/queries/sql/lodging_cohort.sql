-- uses: companies, clean_activities, primary_names
WITH lodging AS (
    SELECT entity_number AS enterprise_number, nace_code, min(line_no) FILTER (classification = 'MAIN') AS first_main
    FROM clean_activities
    WHERE nace_code IN ('55100', '55101', '55102', '55201', '55202', '55203', '55204', '55209', '55210', '55220',
        '55231', '55232', '55233', '55300', '55400', '55900')
    GROUP BY ALL)
SELECT enterprise_number, coalesce(primary_name, '') AS primary_name,
    coalesce(list(nace_code ORDER BY first_main) FILTER (first_main IS NOT NULL), []) AS nace_codes
FROM companies
JOIN lodging USING (enterprise_number)
LEFT JOIN primary_names USING (enterprise_number)
WHERE status = 'AC' AND coalesce(juridical_form, '') NOT IN ('110', '114', '116', '117', '301', '302', '303', '310',
    '320', '330', '340', '350', '400', '411', '412', '413', '414', '415', '416', '417', '418', '419', '420')
GROUP BY enterprise_number, primary_name
