-- uses: clean_activities, first_labels
SELECT line_no, entity_number,
    (row_number() OVER (
        PARTITION BY entity_number
        ORDER BY nace_version DESC NULLS LAST, classification NULLS LAST, line_no))::INT AS position,
    nace_version, nace_code,
    classification, coalesce(c.description, concat('[', classification, ']')) AS classification_label,
    activity_group, coalesce(g.description, concat('[', activity_group, ']')) AS group_label
FROM clean_activities
LEFT JOIN first_labels c ON c.category = 'Classification' AND c.code = trim(classification, E' \t\r\n')
LEFT JOIN first_labels g ON g.category = 'ActivityGroup' AND g.code = trim(activity_group, E' \t\r\n')
WHERE entity_number IS NOT NULL
