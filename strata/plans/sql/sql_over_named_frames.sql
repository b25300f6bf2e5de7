WITH s AS (SELECT * FROM silver_history WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
            WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
g AS (SELECT * FROM gold_history WHERE run_id = (SELECT max(run_id) FROM gold_history))
SELECT s.user_id, count(s.id) AS silver_posts, max(g.post_count) AS gold_posts
FROM s LEFT JOIN g ON s.user_id = g.user_id GROUP BY s.user_id
