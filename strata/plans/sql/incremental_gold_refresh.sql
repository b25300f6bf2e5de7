WITH target AS (
  SELECT user_id, id, title, body, _ingestion_time, updated_at FROM silver_history
  WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
                  WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
src AS (
  SELECT "userId" AS user_id, id, title, body, _ingestion_time FROM post_feed WHERE run_id = 500
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY try_cast(_ingestion_time AS TIMESTAMP) DESC NULLS LAST,
                             title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1),
inserted AS (SELECT * FROM src WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM target WHERE id IS NOT NULL)),
after AS (SELECT user_id, id FROM target UNION ALL SELECT user_id, id FROM src WHERE id IS NULL UNION ALL SELECT user_id, id FROM inserted),
touched AS (SELECT DISTINCT user_id FROM inserted WHERE user_id IS NOT NULL),
counts AS (SELECT a.user_id, count(a.id) AS post_count, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS calculated_at
           FROM after a WHERE a.user_id IN (SELECT user_id FROM touched) GROUP BY a.user_id),
gold AS (SELECT user_id, post_count, calculated_at FROM gold_history WHERE run_id = (SELECT max(run_id) FROM gold_history))
SELECT * FROM gold WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM counts)
UNION ALL SELECT * FROM counts
