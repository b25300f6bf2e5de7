SELECT user_id, post_count, calculated_at FROM gold_history
WHERE run_id = (SELECT max(run_id) FROM gold_history) AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM silver_history WHERE user_id IS NOT NULL AND run_id = (
        SELECT max(h.run_id) FROM silver_history h
        WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded')))
