-- uses: json_responses, current_responses
SELECT enterprise_number, source_name, unnest(items -> '$[*]') AS e,
    generate_subscripts(items -> '$[*]', 1)::INT AS position
FROM (
    SELECT *, if(source_name = 'accounts_json', '$.accounts', '$.statutes') AS member,
        CASE
            WHEN json_type(root) = 'ARRAY' THEN root
            WHEN json_type(root, member) <> 'NULL' THEN root -> member
            ELSE root -> '$.items'
        END AS items
    FROM json_responses SEMI JOIN current_responses USING (payload_id))
