WITH s AS (SELECT * FROM silver_history WHERE id IS NOT NULL
           AND run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded')),
runs AS (SELECT DISTINCT run_id FROM s),
p AS (SELECT * FROM (SELECT run_id AS prev_run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run_id FROM runs) WHERE next_run_id IS NOT NULL),
a AS (SELECT p.*, s.id, s.user_id, s.title, s.body, s._ingestion_time, s.updated_at FROM p JOIN s ON s.run_id = p.prev_run_id),
b AS (SELECT p.*, s.id, s.user_id, s.title, s.body, s._ingestion_time, s.updated_at FROM p JOIN s ON s.run_id = p.next_run_id),
j AS (
  SELECT coalesce(a.next_run_id, b.next_run_id) AS run_id, coalesce(a.prev_run_id, b.prev_run_id) AS prev_run_id,
    CASE WHEN a.id IS NULL THEN 'inserted' WHEN b.id IS NULL THEN 'deleted'
         WHEN a.user_id IS DISTINCT FROM b.user_id OR a.title IS DISTINCT FROM b.title OR a.body IS DISTINCT FROM b.body
              OR a._ingestion_time IS DISTINCT FROM b._ingestion_time THEN 'updated'
         WHEN a.updated_at IS DISTINCT FROM b.updated_at THEN 'restamped' ELSE 'unchanged' END AS change
  FROM a FULL OUTER JOIN b ON a.next_run_id = b.next_run_id AND a.id = b.id)
SELECT run_id, prev_run_id,
  count(*) FILTER (WHERE change = 'inserted') AS inserted, count(*) FILTER (WHERE change = 'deleted') AS deleted,
  count(*) FILTER (WHERE change = 'updated') AS updated, count(*) FILTER (WHERE change = 'restamped') AS restamped,
  count(*) FILTER (WHERE change = 'unchanged') AS unchanged
FROM j GROUP BY run_id, prev_run_id
