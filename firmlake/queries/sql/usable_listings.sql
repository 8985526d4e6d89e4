-- uses: json_responses, current_responses
SELECT enterprise_number
FROM json_responses SEMI JOIN current_responses USING (payload_id)
WHERE source_name = 'deposits' AND json_type(root, '$.content') = 'ARRAY'
