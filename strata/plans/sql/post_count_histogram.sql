WITH c AS (SELECT user_id, count(id) AS post_count FROM silver_history
           WHERE user_id IS NOT NULL AND run_id = (SELECT max(h.run_id) FROM silver_history h
             WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))
           GROUP BY user_id)
SELECT CASE WHEN post_count = 0 THEN 0 ELSE CAST(pow(2, floor(log2(post_count) + 1e-9)) AS BIGINT) END AS bucket_low,
       count(*) AS users, sum(post_count)::BIGINT AS posts
FROM c GROUP BY 1
