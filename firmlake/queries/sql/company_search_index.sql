-- uses: enterprise_documents, filing_kpis
WITH matches AS (
    SELECT 'name' AS request_kind, entity_name AS request_text, enterprise_number, primary_name, status
    FROM (SELECT DISTINCT entity_name, lower(entity_name) AS sought FROM filing_kpis WHERE length(entity_name) >= 2)
    JOIN (SELECT *, lower(primary_name) AS name FROM enterprise_documents) ON contains(name, sought)
    UNION ALL
    SELECT 'filter', unnest([
        CASE WHEN status = 'AC'
            AND len([1 FOR a IN activities IF a.nace_code = '55100' AND a.classification = 'MAIN']) > 0
            THEN 'hotels' END,
        CASE WHEN type_of_enterprise = '2' AND start_date BETWEEN '2020-01-01' AND '2025-12-31' THEN 'young' END,
        CASE WHEN juridical_form = '610' AND contains(lower(primary_name), 'hôtel') THEN 'named' END,
        CASE WHEN status = 'ST' AND contains(lower(primary_name), 'qu') THEN 'short' END]),
        enterprise_number, primary_name, status
    FROM enterprise_documents)
SELECT *, count(*) OVER (PARTITION BY request_kind, request_text) AS match_count
FROM matches
WHERE request_text IS NOT NULL
