WITH s AS (SELECT * FROM silver_history WHERE run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded')),
cells AS (
  SELECT run_id, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS v FROM s UNION ALL
  SELECT run_id, 'id', CAST(id AS VARCHAR) FROM s UNION ALL
  SELECT run_id, 'title', title FROM s UNION ALL
  SELECT run_id, 'body', body FROM s UNION ALL
  SELECT run_id, '_ingestion_time', _ingestion_time FROM s UNION ALL
  SELECT run_id, 'updated_at', CAST(epoch_us(updated_at) AS VARCHAR) FROM s)
SELECT run_id, column_name, count(*) AS "rows", count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS distinct_values
FROM cells GROUP BY ALL
