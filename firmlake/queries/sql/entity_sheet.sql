-- uses: legal_info, address_lines, contact_lists, clean_denominations, clean_establishments, activity_listing
SELECT enterprise_number,
    (SELECT coalesce(upper(replace(first(denomination ORDER BY lang, line_no), 'ß', 'SS')), 'N/A')
        FROM clean_denominations n
        WHERE n.entity_number = l.enterprise_number AND lang IN ('1', '2') AND denomination IS NOT NULL)
        AS display_name,
    formatted_number, status_label, situation_label, form_label, type_label, start_date,
    coalesce(postal_line, 'N/A') AS address_line,
    (SELECT coalesce(list(struct_pack(lang, type_of_denomination, denomination) ORDER BY line_no), [])
        FROM clean_denominations n WHERE n.entity_number = l.enterprise_number) AS denominations,
    (SELECT coalesce(list(struct_pack(nace_version, nace_code, classification_label, group_label)
            ORDER BY nace_version DESC NULLS LAST, line_no), [])
        FROM activity_listing a WHERE a.entity_number = l.enterprise_number) AS activities,
    coalesce(phones, []) AS phones, coalesce(emails, []) AS emails, coalesce(websites, []) AS websites,
    coalesce(sites, []) AS establishment_numbers, coalesce(len(sites), 0) AS establishment_count
FROM legal_info l
LEFT JOIN contact_lists USING (enterprise_number)
LEFT JOIN (
    SELECT enterprise_number, list(establishment_number ORDER BY line_no) AS sites
    FROM clean_establishments GROUP BY ALL) USING (enterprise_number)
LEFT JOIN address_lines ON entity_number = enterprise_number
