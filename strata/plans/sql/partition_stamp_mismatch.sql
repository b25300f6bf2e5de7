SELECT year, month, day, CAST(try_cast(_ingestion_time AS TIMESTAMP) AS DATE) AS stamp_date, count(*) AS "rows"
FROM post_feed
WHERE try_cast(_ingestion_time AS TIMESTAMP) IS NOT NULL
  AND make_date(year, month, day) <> CAST(try_cast(_ingestion_time AS TIMESTAMP) AS DATE)
GROUP BY ALL
