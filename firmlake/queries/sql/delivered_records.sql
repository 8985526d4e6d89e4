-- uses: extract_records
WITH records AS (
    SELECT file_name, line_no + (1::BIGINT << 50) AS line_no,
        map(header, [fields[i] FOR i IN range(1, len(header) + 1)]) AS f
    FROM extract_records
    WHERE len(fields) <= len(header) AND file_name[:-5] IN (
        'enterprise', 'establishment', 'denomination', 'address', 'activity', 'contact'))
SELECT *, regexp_replace(
    f[CASE file_name WHEN 'enterprise.csv' THEN 'EnterpriseNumber'
        WHEN 'establishment.csv' THEN 'EstablishmentNumber' ELSE 'EntityNumber' END],
    '[. \t\r\n]', '', 'g') AS number
FROM records
WHERE number <> ''
