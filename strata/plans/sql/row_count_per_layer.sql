SELECT 'bronze' AS layer, run_id, count(*) AS row_count FROM post_feed GROUP BY run_id
UNION ALL SELECT 'silver', run_id, count(*) FROM silver_history GROUP BY run_id
UNION ALL SELECT 'gold', run_id, count(*) FROM gold_history GROUP BY run_id
