-- uses: enterprise_documents
SELECT enterprise_number, primary_name, status_label, form_label,
    coalesce(address.municipality_fr, '') AS city, coalesce(address.zipcode, '') AS zipcode,
    [a.nace_label FOR a IN activities IF a.nace_label <> ''][:2] AS activity_labels
FROM enterprise_documents
