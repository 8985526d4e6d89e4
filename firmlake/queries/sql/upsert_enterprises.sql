-- uses: companies, extract_records
WITH incoming AS (
    SELECT DISTINCT ON (enterprise_number)
        regexp_replace(fields[list_position(header, 'EnterpriseNumber')], '[. \t\r\n]', '', 'g') AS enterprise_number,
        fields[list_position(header, 'Status')] AS status,
        fields[list_position(header, 'JuridicalSituation')] AS juridical_situation,
        fields[list_position(header, 'TypeOfEnterprise')] AS type_of_enterprise,
        fields[list_position(header, 'JuridicalForm')] AS juridical_form,
        fields[list_position(header, 'JuridicalFormCAC')] AS juridical_form_cac,
        fields[list_position(header, 'StartDate')] AS start_date
    FROM extract_records
    WHERE file_name = 'enterprise.csv' AND len(fields) <= len(header) AND enterprise_number <> ''
    ORDER BY line_no),
known AS (SELECT nullif(COLUMNS(*), '') FROM companies)
SELECT *, 'kept' AS outcome FROM known ANTI JOIN incoming USING (enterprise_number)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN known USING (enterprise_number)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM known)
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM known) SEMI JOIN known USING (enterprise_number)
