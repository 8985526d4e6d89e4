-- uses: similar_company_names
WITH RECURSIVE edges AS (
    SELECT zipcode, unnest([number_a, number_b]) AS a, unnest([number_b, number_a]) AS b FROM similar_company_names),
reached AS (
    FROM edges
    UNION
    SELECT reached.zipcode, reached.a, edges.b FROM reached JOIN edges ON edges.a = reached.b)
SELECT a AS enterprise_number, zipcode, min(b) AS group_id, count(*) AS group_size
FROM reached
GROUP BY a, zipcode
