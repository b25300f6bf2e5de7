SELECT run_id, count(*) AS total_rows, count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_owner_rows, count(DISTINCT id) AS distinct_ids
FROM silver_history WHERE run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded')
GROUP BY run_id
