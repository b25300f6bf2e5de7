WITH target AS (
  SELECT user_id, id, title, body, _ingestion_time, updated_at FROM silver_history
  WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
                  WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
times AS (SELECT run_id, min(scheduled_at) AS t FROM load_runs GROUP BY run_id),
chosen AS (
  SELECT * FROM post_feed
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY try_cast(_ingestion_time AS TIMESTAMP) DESC NULLS LAST,
                             title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1),
loads AS (
  SELECT c.id, c.title, c.body, tm.t AS updated_at, c.run_id AS from_run, lead(c.run_id) OVER by_run AS to_run,
         first_value(c."userId") OVER by_run AS user_id, first_value(c._ingestion_time) OVER by_run AS _ingestion_time
  FROM chosen c LEFT JOIN times tm USING (run_id) WHERE c.id IS NOT NULL WINDOW by_run AS (PARTITION BY c.id ORDER BY c.run_id))
SELECT t.*, NULL::BIGINT AS from_run, n.run_id AS to_run
FROM target t LEFT JOIN (SELECT id, min(run_id) AS run_id FROM chosen GROUP BY id) n ON n.id = t.id
UNION ALL SELECT t.user_id, l.id, l.title, l.body, t._ingestion_time, l.updated_at, l.from_run, l.to_run FROM loads l JOIN target t ON t.id = l.id
UNION ALL SELECT user_id, id, title, body, _ingestion_time, updated_at, from_run, to_run FROM loads WHERE id NOT IN (SELECT id FROM target WHERE id IS NOT NULL)
UNION ALL SELECT c."userId", c.id, c.title, c.body, c._ingestion_time, tm.t, c.run_id, NULL FROM chosen c LEFT JOIN times tm USING (run_id) WHERE c.id IS NULL
