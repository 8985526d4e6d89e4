-- uses: filing_paths
WITH lines AS (
    SELECT enterprise_number, fiscal_year, reference, generate_subscripts(parts, 1)::INT AS line_no,
        unnest(parts) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS parts FROM filing_paths)),
fields AS (
    SELECT *, regexp_extract(line, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"$', ['k', 'v']) AS entry
    FROM lines
    WHERE regexp_full_match(line, '"([^"]|"")*","([^"]|"")*"'))
SELECT enterprise_number, fiscal_year, reference, line_no,
    trim(trim(replace(entry.k, '""', '"'), E' \t\r\n'), '"') AS entry_key,
    trim(trim(replace(entry.v, '""', '"'), E' \t\r\n'), '"') AS raw_value,
    CASE WHEN regexp_full_match(raw_value, '[+-]?[0-9]{1,15}([.,][0-9]+)?')
        THEN replace(raw_value, ',', '.')::DECIMAL(20, 2) END AS amount
FROM fields
