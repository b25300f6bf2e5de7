SELECT run_id, count(*) AS row_count, count(*) > 0 AS proceed FROM silver_history GROUP BY run_id
UNION ALL SELECT 0, 0, false
