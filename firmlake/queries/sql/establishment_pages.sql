-- uses: establishment_profile
SELECT enterprise_number, parent_name, ((place + 99) // 100)::INT AS page_no,
    list(struct_pack(establishment_number, zipcode, municipality, street) ORDER BY place) AS establishments
FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number ORDER BY line_no) AS place FROM establishment_profile)
WHERE enterprise_number IS NOT NULL
GROUP BY ALL
