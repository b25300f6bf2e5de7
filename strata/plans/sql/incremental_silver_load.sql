WITH target AS (
  SELECT user_id, id, title, body, _ingestion_time, updated_at FROM silver_history
  WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
                  WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
times AS (SELECT run_id, min(scheduled_at) AS t FROM load_runs GROUP BY run_id),
chosen AS (
  SELECT * FROM post_feed
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY try_cast(_ingestion_time AS TIMESTAMP) DESC NULLS LAST,
                             title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1),
firsts AS (SELECT * FROM chosen WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id) = 1),
lasts AS (SELECT * FROM chosen WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC) = 1),
delivered AS (
  SELECT f."userId" AS user_id, f.id, l.title, l.body, f._ingestion_time, tm.t AS updated_at
  FROM firsts f JOIN lasts l USING (id) LEFT JOIN times tm ON tm.run_id = l.run_id)
SELECT t.user_id, t.id, d.title, d.body, t._ingestion_time, d.updated_at FROM target t JOIN delivered d ON t.id = d.id
UNION ALL SELECT * FROM target WHERE id IS NULL OR id NOT IN (SELECT id FROM delivered)
UNION ALL SELECT * FROM delivered WHERE id NOT IN (SELECT id FROM target WHERE id IS NOT NULL)
UNION ALL SELECT c."userId", c.id, c.title, c.body, c._ingestion_time, tm.t FROM chosen c LEFT JOIN times tm USING (run_id) WHERE c.id IS NULL
