-- uses: enterprise_profile
SELECT (row_number() OVER (ORDER BY count(*) DESC, municipality NULLS LAST))::INT AS position, municipality,
    count(*) AS company_count
FROM enterprise_profile
WHERE status = 'AC' AND regexp_full_match(zipcode, '[0-9]{4}') AND zipcode BETWEEN '1000' AND '1210'
GROUP BY municipality
QUALIFY position <= 10
