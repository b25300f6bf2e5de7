WITH r AS (SELECT DISTINCT ON (run_id, layer) * FROM load_runs)
SELECT run_id, min(scheduled_at) AS scheduled_at,
       max(status) FILTER (WHERE layer = 'bronze') AS bronze_status,
       max(status) FILTER (WHERE layer = 'silver') AS silver_status,
       max(status) FILTER (WHERE layer = 'gold') AS gold_status,
       min(started_at) AS started_at, max(finished_at) AS finished_at,
       CAST(floor((epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1000000) AS BIGINT) AS duration_seconds,
       coalesce(bool_and(status = 'succeeded') AND count(*) = 3, false) AS ok
FROM r GROUP BY run_id
