-- uses: enterprise_profile, extract_records
WITH records AS (
    SELECT file_name, line_no, map(header, [fields[i] FOR i IN range(1, len(header) + 1)]) AS f
    FROM extract_records
    WHERE len(fields) <= len(header)
        AND file_name IN ('enterprise.csv', 'denomination.csv', 'address.csv', 'activity.csv')),
keyed AS (
    SELECT *, regexp_replace(coalesce(f['EnterpriseNumber'], f['EntityNumber']), '[. \t\r\n]', '', 'g') AS number
    FROM records),
roots AS (
    SELECT DISTINCT ON (number) number, f FROM keyed WHERE file_name = 'enterprise.csv' AND number <> ''
    ORDER BY line_no),
legal_names AS (
    SELECT DISTINCT ON (number) number, f FROM keyed
    WHERE file_name = 'denomination.csv' AND f['TypeOfDenomination'] = '001'
    ORDER BY CASE f['Language'] WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END, line_no),
offices AS (
    SELECT DISTINCT ON (number) number, f FROM keyed WHERE file_name = 'address.csv' AND f['TypeOfAddress'] = 'REGO'
    ORDER BY line_no),
trades AS (
    SELECT DISTINCT ON (number) number, f FROM keyed WHERE file_name = 'activity.csv' AND f['Classification'] = 'MAIN'
    ORDER BY f['NaceVersion'] DESC NULLS LAST, line_no),
compared AS (
    SELECT e.number, p.enterprise_number IS NULL AS is_new,
        unnest(['status', 'juridical_situation', 'juridical_form', 'legal_name', 'zipcode', 'municipality', 'street',
            'house_number', 'nace_code']) AS field_name,
        unnest([status, juridical_situation, juridical_form, legal_name, zipcode, municipality, street,
            house_number, nace_code]) AS old_value,
        unnest([e.f['Status'], e.f['JuridicalSituation'], e.f['JuridicalForm'], n.f['Denomination'], o.f['Zipcode'],
            coalesce(o.f['MunicipalityFR'], o.f['MunicipalityNL']), coalesce(o.f['StreetFR'], o.f['StreetNL']),
            o.f['HouseNumber'], t.f['NaceCode']]) AS new_value
    FROM roots e
    LEFT JOIN legal_names n ON n.number = e.number
    LEFT JOIN offices o ON o.number = e.number
    LEFT JOIN trades t ON t.number = e.number
    LEFT JOIN enterprise_profile p ON p.enterprise_number = e.number)
SELECT number AS enterprise_number, field_name,
    CASE WHEN is_new THEN 'new_company' WHEN old_value IS NULL THEN 'filled' ELSE 'changed' END AS change_type,
    old_value, new_value
FROM compared
WHERE new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value
