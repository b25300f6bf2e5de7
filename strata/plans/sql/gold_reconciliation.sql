WITH s AS (SELECT user_id, count(id) AS silver_count FROM silver_history
           WHERE user_id IS NOT NULL AND run_id = (SELECT max(h.run_id) FROM silver_history h
             WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))
           GROUP BY user_id),
g AS (SELECT user_id, max(post_count) AS gold_count FROM gold_history
      WHERE user_id IS NOT NULL AND run_id = (SELECT max(run_id) FROM gold_history) GROUP BY user_id)
SELECT coalesce(g.user_id, s.user_id) AS user_id, g.gold_count, s.silver_count,
       CASE WHEN s.user_id IS NULL THEN 'gold_only' WHEN g.user_id IS NULL THEN 'silver_only'
            WHEN g.gold_count = s.silver_count THEN 'match' ELSE 'mismatch' END AS status
FROM g FULL OUTER JOIN s ON g.user_id = s.user_id
