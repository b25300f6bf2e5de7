WITH b AS (SELECT DISTINCT id FROM post_feed WHERE run_id <= 744 AND id IS NOT NULL),
s AS (SELECT DISTINCT id FROM silver_history WHERE id IS NOT NULL AND run_id = (SELECT max(h.run_id) FROM silver_history h
       WHERE h.run_id <= 744 AND h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded')))
SELECT coalesce(b.id, s.id) AS id, CASE WHEN s.id IS NULL THEN 'bronze_only' ELSE 'silver_only' END AS side
FROM b FULL OUTER JOIN s ON b.id = s.id WHERE b.id IS NULL OR s.id IS NULL
