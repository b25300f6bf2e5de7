SELECT date_trunc('hour', try_cast(_ingestion_time AS TIMESTAMP)) AS window_start, count(*) AS records,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT "userId") AS distinct_users
FROM post_feed WHERE try_cast(_ingestion_time AS TIMESTAMP) IS NOT NULL GROUP BY 1
