WITH c AS (SELECT user_id, count(id) AS post_count FROM silver_history
           WHERE user_id IS NOT NULL AND run_id = (SELECT max(h.run_id) FROM silver_history h
             WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))
           GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, user_id ASC) AS INTEGER) AS rank, user_id, post_count
FROM c QUALIFY rank <= 10
