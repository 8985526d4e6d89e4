-- uses: nest_enterprises, last_labels, dedup_activities, normalize_start_dates
WITH dates AS (
    SELECT DISTINCT coalesce(start_date, '') AS start_date, start_date_text
    FROM enterprises JOIN normalize_start_dates USING (line_no)
    WHERE source_table = 'enterprises')
SELECT enterprise_number, status,
    coalesce((
        SELECT first(description ORDER BY length(code) DESC) FROM last_labels
        WHERE category = 'Status' AND status <> '' AND code IN (status, repeat('0', 3 - length(status)) || status)),
        '') AS status_label,
    juridical_situation, type_of_enterprise, juridical_form,
    coalesce((
        SELECT first(description ORDER BY length(code) DESC) FROM last_labels
        WHERE category = 'JuridicalForm' AND juridical_form <> ''
            AND code IN (juridical_form, repeat('0', 3 - length(juridical_form)) || juridical_form)),
        '') AS form_label,
    start_date_text AS start_date,
    coalesce(ranked[1].denomination, '') AS primary_name,
    ranked AS denominations,
    [a FOR a IN addresses IF a.type_of_address = 'REGO'][1] AS address,
    (SELECT coalesce(list(struct_pack(activity_group, nace_version, nace_code, classification, nace_label)
            ORDER BY position), [])
        FROM dedup_activities WHERE entity_number = enterprise_number) AS activities,
    contacts
FROM (
    SELECT *,
        [n FOR n IN denominations IF n.type_of_denomination = '001' AND n.lang = '1']
        || [n FOR n IN denominations IF n.type_of_denomination = '001' AND n.lang <> '1']
        || [n FOR n IN denominations IF n.type_of_denomination <> '001' AND n.lang = '1']
        || [n FOR n IN denominations IF n.type_of_denomination <> '001' AND n.lang <> '1'] AS ranked
    FROM nest_enterprises)
JOIN dates USING (start_date)
