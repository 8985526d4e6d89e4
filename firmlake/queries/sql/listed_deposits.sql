-- uses: json_responses
-- The deposits of every listing, current or not.
SELECT payload_id, fetched_at, enterprise_number, position, e ->> 'id' AS deposit_id, e ->> 'reference' AS reference,
    e ->> 'enterpriseNumber' AS listed_number, e ->> 'periodEndDateYear' AS period_end_year,
    e ->> 'periodEndDate' AS period_end_date, e ->> 'depositDate' AS deposit_date,
    coalesce((e -> 'migration')::VARCHAR = 'true', false) AS migrated,
    try_cast(root ->> 'totalElements' AS BIGINT) AS total_elements,
    try_cast(root ->> 'totalPages' AS BIGINT) AS total_pages
FROM (
    SELECT *, unnest(root -> '$.content[*]') AS e, generate_subscripts(root -> '$.content[*]', 1)::INT AS position
    FROM json_responses
    WHERE source_name = 'deposits')
