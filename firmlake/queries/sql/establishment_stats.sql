-- uses: establishment_profile
SELECT enterprise_number, parent_name, count(establishment_number) AS establishment_count,
    list(struct_pack(establishment_number, zipcode, municipality, street) ORDER BY line_no) AS establishments
FROM establishment_profile
GROUP BY ALL
