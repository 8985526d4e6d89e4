-- uses: clean_activities, last_labels
WITH filled AS (
    SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), ''),
        CASE WHEN regexp_full_match(nace_version, '[0-9]{1,9}') THEN nace_version::INT END AS edition
    FROM clean_activities
    WHERE entity_number IS NOT NULL),
grouped AS (
    SELECT *, first(line_no) OVER trade AS first_line, first(edition) OVER trade AS first_edition
    FROM filled
    WINDOW trade AS (PARTITION BY entity_number, nace_code, classification ORDER BY line_no)),
kept AS (
    SELECT DISTINCT ON (first_line) *
    FROM grouped
    ORDER BY CASE WHEN first_edition IS NOT NULL THEN edition END DESC NULLS LAST, line_no)
SELECT entity_number, (row_number() OVER (PARTITION BY entity_number ORDER BY first_line))::INT AS position,
    activity_group, nace_version, nace_code, classification,
    coalesce(nullif(own.description, ''), general.description, '') AS nace_label
FROM kept
LEFT JOIN last_labels own ON own.category = 'Nace' || nace_version AND own.code = nace_code
LEFT JOIN last_labels general ON general.category = 'NaceCode' AND general.code = nace_code
