WITH target AS (
  SELECT user_id, id, title, body, _ingestion_time, updated_at FROM silver_history
  WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
                  WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
src AS (
  SELECT "userId" AS user_id, id, title, body, _ingestion_time, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS updated_at
  FROM post_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY try_cast(_ingestion_time AS TIMESTAMP) DESC NULLS LAST, run_id DESC,
                             title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1)
SELECT t.user_id, t.id, s.title, s.body, t._ingestion_time, s.updated_at FROM target t JOIN src s ON t.id = s.id
UNION ALL SELECT * FROM target WHERE id IS NULL OR id NOT IN (SELECT id FROM src WHERE id IS NOT NULL)
UNION ALL SELECT * FROM src WHERE id IS NULL OR id NOT IN (SELECT id FROM target WHERE id IS NOT NULL)
