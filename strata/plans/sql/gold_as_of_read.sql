SELECT run_id, user_id, post_count, calculated_at FROM gold_history
WHERE run_id = (SELECT max(h.run_id) FROM gold_history h WHERE h.run_id <= 50
                AND h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'gold' AND status = 'succeeded'))
