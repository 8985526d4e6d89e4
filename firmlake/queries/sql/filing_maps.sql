-- uses: read_filings
-- The last entry of each key: as text in t and as an amount in a.
SELECT enterprise_number, fiscal_year, reference,
    map_from_entries(list((entry_key, raw_value))) AS t,
    map_from_entries(list((entry_key, amount))) AS a,
    coalesce(list(struct_pack(entry_key, amount) ORDER BY entry_key)
        FILTER (regexp_matches(entry_key, '^[0-9]') AND amount IS NOT NULL), []) AS amounts,
    bool_or(regexp_matches(entry_key, '^[0-9]') AND amount IS NULL) AS has_text_amount
FROM (
    SELECT DISTINCT ON (enterprise_number, fiscal_year, reference, entry_key) *
    FROM read_filings
    ORDER BY line_no DESC)
GROUP BY enterprise_number, fiscal_year, reference
