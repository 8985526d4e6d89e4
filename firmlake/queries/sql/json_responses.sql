SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS root
FROM payloads
WHERE http_status = 200 AND source_name IN ('deposits', 'accounts_json', 'statutes', 'statute_summary')
