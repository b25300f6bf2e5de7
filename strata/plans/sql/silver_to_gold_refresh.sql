WITH target AS (SELECT user_id, post_count, calculated_at FROM gold_history WHERE run_id = (SELECT max(run_id) FROM gold_history)),
src AS (SELECT user_id, count(id) AS post_count, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS calculated_at FROM silver_history
        WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
                        WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))
        GROUP BY user_id)
SELECT t.user_id, s.post_count, s.calculated_at FROM target t JOIN src s ON t.user_id = s.user_id
UNION ALL SELECT * FROM target WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM src WHERE user_id IS NOT NULL)
UNION ALL SELECT * FROM src WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM target WHERE user_id IS NOT NULL)
