-- uses: enterprise_profile, establishment_profile, all_activities, filing_kpis
SELECT *
FROM (
    SELECT enterprise_number, 'profile', enterprise_number, legal_name FROM enterprise_profile
    UNION ALL
    SELECT enterprise_number, 'establishment', establishment_number, establishment_name FROM establishment_profile
    UNION ALL SELECT entity_number, 'activity', nace_code, nace_label FROM all_activities
    UNION ALL SELECT enterprise_number, 'filing', reference, entity_name FROM filing_kpis
) AS records(enterprise_number, record_type, record_key, label)
WHERE enterprise_number IN (SELECT enterprise_number FROM payloads WHERE source_name = 'company_page')
