WITH target AS (
  SELECT user_id, id FROM silver_history
  WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
                  WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
chosen AS (
  SELECT * FROM post_feed
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY try_cast(_ingestion_time AS TIMESTAMP) DESC NULLS LAST,
                             title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1),
firsts AS (SELECT "userId" AS user_id, id FROM chosen WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id) = 1),
final AS (
  SELECT * FROM target
  UNION ALL SELECT * FROM firsts WHERE id NOT IN (SELECT id FROM target WHERE id IS NOT NULL)
  UNION ALL SELECT "userId", id FROM chosen WHERE id IS NULL)
SELECT user_id, count(id) AS post_count FROM final GROUP BY user_id
