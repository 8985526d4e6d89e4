-- uses: clean_activities
SELECT code_2008, code_2025, count(*) AS entity_count,
    count(*) / sum(count(*)) OVER (PARTITION BY code_2008) AS share_of_old
FROM (
    SELECT arg_min(nace_code, line_no) FILTER (nace_version = '2008') AS code_2008,
        arg_min(nace_code, line_no) FILTER (nace_version = '2025') AS code_2025
    FROM clean_activities
    WHERE classification = 'MAIN' AND nace_code IS NOT NULL AND entity_number IS NOT NULL
    GROUP BY entity_number)
WHERE coalesce(code_2008, code_2025) IS NOT NULL
GROUP BY code_2008, code_2025
