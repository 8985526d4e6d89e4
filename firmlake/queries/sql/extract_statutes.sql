-- uses: json_responses, current_responses
WITH RECURSIVE filled AS (
    SELECT enterprise_number, page_no, root -> '$.statutes[*]' AS deeds,
        coalesce(try_cast(root ->> 'totalItems' AS BIGINT), 0) AS total
    FROM json_responses SEMI JOIN current_responses USING (payload_id)
    WHERE source_name = 'statutes' AND contains(content_type, 'application/json') AND len(deeds) > 0),
turned AS (
    SELECT *, 0::BIGINT AS earlier FROM filled WHERE page_no = 1
    UNION ALL
    SELECT f.*, t.earlier + len(t.deeds)
    FROM turned t JOIN filled f ON f.enterprise_number = t.enterprise_number AND f.page_no = t.page_no + 1
    WHERE t.earlier + len(t.deeds) < t.total)
SELECT enterprise_number, (earlier + place)::INT AS position, page_no, e ->> 'documentId' AS document_id,
    e ->> 'deedDate' AS deed_date, e ->> 'documentTitle' AS title
FROM (SELECT *, unnest(deeds) AS e, generate_subscripts(deeds, 1) AS place FROM turned)
WHERE (e ->> 'documentStatus') = 'DONE'
