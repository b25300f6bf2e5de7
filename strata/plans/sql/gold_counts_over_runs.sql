SELECT run_id, any_value(run_ts) AS run_ts, user_id, count(id) AS post_count FROM silver_history
WHERE run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded')
GROUP BY run_id, user_id
