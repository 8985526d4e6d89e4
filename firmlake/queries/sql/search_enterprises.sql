-- uses: search_cards
SELECT search_text, (row_number() OVER (PARTITION BY search_text ORDER BY enterprise_number))::INT AS position,
    * EXCLUDE (search_text)
FROM (
    SELECT *, unnest([' hôtel ', '^gîte .*n$', 'QUORVANTEL', '04.1', '0200-000-123', 'e']) AS search_text
    FROM search_cards)
WHERE length(search_text) >= 2 AND CASE
    WHEN regexp_full_match(translate(trim(search_text), '.-', ''), '\d+')
        THEN starts_with(enterprise_number, translate(trim(search_text), '.-', ''))
    ELSE regexp_matches(primary_name, '(?i)' || trim(search_text)) END
QUALIFY position <= 20
