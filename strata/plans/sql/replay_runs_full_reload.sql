WITH target AS (
  SELECT user_id, id, title, body, _ingestion_time, updated_at FROM silver_history
  WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
                  WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
times AS (SELECT run_id, min(scheduled_at) AS t FROM load_runs GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM post_feed),
last_time AS (SELECT tm.t FROM times tm WHERE tm.run_id = (SELECT max(run_id) FROM runs)),
ranked AS (SELECT *, try_cast(_ingestion_time AS TIMESTAMP) AS ts FROM post_feed),
first_run AS (SELECT id, min(run_id) AS r FROM ranked WHERE id IS NOT NULL GROUP BY id),
first_pick AS (
  SELECT x.* FROM ranked x JOIN first_run f ON x.id = f.id AND x.run_id = f.r
  QUALIFY row_number() OVER (PARTITION BY x.id ORDER BY ts DESC NULLS LAST, title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1),
top_pick AS (
  SELECT * FROM ranked WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, run_id DESC, title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1),
delivered AS (
  SELECT f."userId" AS user_id, f.id, p.title, p.body, f._ingestion_time, (SELECT t FROM last_time) AS updated_at
  FROM first_pick f JOIN top_pick p USING (id)),
null_runs AS (
  SELECT r.run_id AS at_run, n.*, row_number() OVER (PARTITION BY r.run_id ORDER BY n.ts DESC NULLS LAST, n.run_id DESC,
         n.title DESC NULLS LAST, n.body DESC NULLS LAST, n."userId" DESC NULLS LAST) AS rk
  FROM runs r JOIN ranked n ON n.id IS NULL AND n.run_id <= r.run_id)
SELECT t.user_id, t.id, d.title, d.body, t._ingestion_time, d.updated_at FROM target t JOIN delivered d ON t.id = d.id
UNION ALL SELECT * FROM target WHERE id IS NULL OR id NOT IN (SELECT id FROM delivered)
UNION ALL SELECT * FROM delivered WHERE id NOT IN (SELECT id FROM target WHERE id IS NOT NULL)
UNION ALL SELECT n."userId", NULL, n.title, n.body, n._ingestion_time, tm.t FROM null_runs n LEFT JOIN times tm ON tm.run_id = n.at_run WHERE rk = 1
