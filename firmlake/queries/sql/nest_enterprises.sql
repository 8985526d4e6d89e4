-- uses: companies, clean_denominations, clean_addresses, clean_activities, clean_contacts
WITH names AS (SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM clean_denominations),
places AS (SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM clean_addresses),
trades AS (SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM clean_activities),
channels AS (SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM clean_contacts)
SELECT *,
    (SELECT coalesce(list(struct_pack(lang, type_of_denomination, denomination) ORDER BY line_no), [])
        FROM names WHERE entity_number = enterprise_number) AS denominations,
    (SELECT coalesce(list(struct_pack(type_of_address, zipcode, municipality_fr, municipality_nl, street_fr, street_nl,
            house_number, box, country_fr, country_nl) ORDER BY line_no), [])
        FROM places WHERE entity_number = enterprise_number) AS addresses,
    (SELECT coalesce(list(struct_pack(activity_group, nace_version, nace_code, classification) ORDER BY line_no), [])
        FROM trades WHERE entity_number = enterprise_number) AS activities,
    (SELECT coalesce(list(struct_pack(entity_contact, contact_type, contact_value) ORDER BY line_no), [])
        FROM channels WHERE entity_number = enterprise_number) AS contacts
FROM (SELECT coalesce(COLUMNS(*), '') FROM companies)
