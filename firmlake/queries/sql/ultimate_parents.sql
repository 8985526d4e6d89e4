-- uses: extract_entity_links
WITH RECURSIVE parents AS (
    SELECT enterprise_number, arg_min(linked_number, position) AS parent_number
    FROM extract_entity_links
    WHERE link_type = 'Filiale de' AND linked_number <> enterprise_number
    GROUP BY enterprise_number),
ancestors AS (
    SELECT *, parent_number AS ancestor FROM parents
    UNION
    SELECT a.enterprise_number, a.parent_number, p.parent_number
    FROM ancestors a JOIN parents p ON p.enterprise_number = a.ancestor)
SELECT enterprise_number, parent_number, top AS ultimate_parent, if(top IS NULL, NULL, steps) AS depth,
    top IS NULL AS is_circular
FROM (
    SELECT enterprise_number, parent_number, count(*)::INT AS steps,
        max(ancestor) FILTER (ancestor NOT IN (SELECT enterprise_number FROM parents)) AS top
    FROM ancestors
    GROUP BY enterprise_number, parent_number)
