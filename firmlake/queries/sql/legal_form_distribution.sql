-- uses: enterprise_profile
SELECT (row_number() OVER (ORDER BY count(*) DESC, form_label))::INT AS position, form_label, count(*) AS company_count
FROM enterprise_profile
WHERE form_label IS NOT NULL
GROUP BY form_label
QUALIFY position <= 10
