SELECT lpad(CAST(year AS VARCHAR), 4, '0') AS year, lpad(CAST(month AS VARCHAR), 2, '0') AS month,
       lpad(CAST(day AS VARCHAR), 2, '0') AS day, "userId", id, title, body, _ingestion_time
FROM post_feed
