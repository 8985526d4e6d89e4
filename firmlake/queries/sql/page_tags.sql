-- Every tag of every fetched page, with the text that follows it. Only common entities are decoded.
WITH tokens AS (
    SELECT payload_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS token
    FROM (
        SELECT payload_id,
            regexp_extract_all(regexp_replace(body, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'), '<[^>]*>[^<]*')
                AS parts
        FROM payloads
        WHERE http_status = 200 AND source_name IN ('officers', 'company_page', 'accounts_html', 'publications'))),
decoded AS (
    SELECT *,
        token.replace('&nbsp;', chr(160)).replace('&eacute;', 'é').replace('&#232;', 'è').replace('&#x27;', '''')
            .replace('&quot;', '"').replace('&amp;', '&') AS plain
    FROM tokens)
SELECT payload_id, place, lower(regexp_extract(token, '^<(/?\w+)', 1)) AS tag,
    trim(regexp_extract(token, '^<[^>]* class=("[^"]*"|\w+)', 1), '"') AS classes,
    nullif(regexp_extract(plain, '^<[^>]* href=["'']([^"'']*)', 1), '') AS href,
    trim(regexp_extract(plain, '(?s)>(.*)', 1), E' \t\r\n' || chr(160)) AS run,
    count(*) FILTER (tag = 'table') OVER (PARTITION BY payload_id ORDER BY place) AS table_no
FROM decoded
