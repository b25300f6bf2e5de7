SELECT id, min(try_cast(_ingestion_time AS TIMESTAMP)) AS first_seen, max(try_cast(_ingestion_time AS TIMESTAMP)) AS last_seen,
       min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS deliveries
FROM post_feed WHERE id IS NOT NULL GROUP BY id
