WITH s AS (SELECT * FROM silver_history WHERE run_id = (SELECT max(h.run_id) FROM silver_history h
            WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
a AS (SELECT *, (epoch_us(run_ts) - epoch_us(updated_at)) / 3600000000.0 AS hours FROM s)
SELECT CASE WHEN hours < 0 THEN 'future' WHEN hours < 1 THEN 'under_1h' WHEN hours < 24 THEN '1h_to_1d'
            WHEN hours < 168 THEN '1d_to_7d' ELSE 'over_7d' END AS age_bucket,
       count(*) AS "rows", min(updated_at) AS oldest_updated_at
FROM a GROUP BY 1
