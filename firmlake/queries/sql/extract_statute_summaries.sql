-- uses: json_list_elements
SELECT enterprise_number, position, coalesce(e ->> 'date', e ->> 'depositDate', 'N/A') AS deed_date,
    coalesce(e ->> 'type', e ->> 'documentType', 'N/A') AS deed_type,
    coalesce(e ->> 'description', e ->> 'title', 'N/A') AS description,
    coalesce(e ->> 'url', e ->> 'documentUrl', '') AS url
FROM json_list_elements
WHERE source_name = 'statute_summary'
