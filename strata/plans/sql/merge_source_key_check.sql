SELECT id, count(*) AS row_count,
       count(DISTINCT [CAST("userId" AS VARCHAR), title, body, _ingestion_time]::VARCHAR) AS distinct_versions
FROM post_feed WHERE run_id = 500 AND id IS NOT NULL GROUP BY id HAVING count(*) > 1
