-- uses: enterprise_profile
WITH names AS (
    SELECT enterprise_number, zipcode,
        trim(regexp_replace(nfc_normalize(lower(legal_name)), '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) AS words,
        list_distinct([words[i:i + 2] FOR i IN range(1, length(words) - 1)]) AS pieces
    FROM enterprise_profile),
postings AS (SELECT enterprise_number, zipcode, len(pieces) AS size, unnest(pieces) AS piece FROM names)
SELECT a.enterprise_number AS number_a, b.enterprise_number AS number_b, zipcode,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM postings a JOIN postings b USING (zipcode, piece)
WHERE a.enterprise_number < b.enterprise_number
GROUP BY number_a, number_b, zipcode, a.size, b.size
HAVING similarity >= 0.8
