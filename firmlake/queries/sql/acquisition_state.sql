WITH own AS (
    SELECT DISTINCT * FROM state_events
    WHERE enterprise_number IS NOT NULL AND kind IN ('enqueue', 'start', 'success', 'failure', 'refresh')),
timeline AS (
    FROM own
    UNION ALL BY NAME
    SELECT DISTINCT i.event_id, i.ts, i.kind, own.enterprise_number
    FROM state_events i JOIN own ON (i.ts, i.event_id) > (own.ts, own.event_id)
    WHERE i.kind = 'interrupt'),
applied AS (
    SELECT *
    FROM timeline
    WINDOW life AS (PARTITION BY enterprise_number ORDER BY ts, event_id)
    QUALIFY CASE kind
        WHEN 'enqueue' THEN row_number() OVER life = 1
        WHEN 'interrupt' THEN lag(if(kind IN ('enqueue', 'refresh'), NULL, kind) IGNORE NULLS) OVER life = 'start'
        ELSE true END)
SELECT enterprise_number,
    CASE last(kind ORDER BY ts, event_id) FILTER (kind <> 'refresh')
        WHEN 'start' THEN 'in_progress' WHEN 'success' THEN 'done' WHEN 'failure' THEN 'failed'
        WHEN 'interrupt' THEN 'failed' ELSE 'pending' END AS status,
    coalesce(last(filings_count ORDER BY ts, event_id)
        FILTER (kind IN ('success', 'refresh') AND filings_count IS NOT NULL), 0) AS filings_count,
    last(CASE kind WHEN 'failure' THEN left(error_text, 200) WHEN 'interrupt' THEN 'interrupted' END
        ORDER BY ts, event_id) FILTER (kind IN ('success', 'failure', 'interrupt')) AS error_text,
    max(ts) AS updated_at
FROM applied
GROUP BY enterprise_number
