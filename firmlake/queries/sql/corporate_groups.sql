-- uses: extract_entity_links
WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([enterprise_number, linked_number]) AS a, unnest([linked_number, enterprise_number]) AS b
    FROM extract_entity_links
    WHERE linked_number <> enterprise_number),
reached AS (
    FROM edges
    UNION
    SELECT reached.a, edges.b FROM reached JOIN edges ON edges.a = reached.b)
SELECT a AS enterprise_number, min(b) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE edges.a = reached.a) AS neighbour_count
FROM reached
GROUP BY a
