WITH r AS (SELECT DISTINCT ON (run_id, layer) * FROM load_runs)
SELECT layer, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'timed_out') AS timed_out, count(*) FILTER (WHERE status = 'not_run') AS not_run,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (WHERE status = 'succeeded') AS mean_seconds,
       CAST(max(floor((epoch_us(finished_at) - epoch_us(started_at)) / 1e6)) FILTER (WHERE status = 'succeeded') AS BIGINT) AS max_seconds
FROM r GROUP BY layer
