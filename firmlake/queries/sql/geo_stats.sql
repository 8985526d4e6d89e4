-- uses: enterprise_profile
SELECT zipcode, municipality, count(*) AS company_count, count(DISTINCT nace_code) AS sector_count
FROM enterprise_profile
WHERE zipcode IS NOT NULL
GROUP BY ALL
