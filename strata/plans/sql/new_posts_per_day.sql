WITH f AS (SELECT id, min(try_cast(_ingestion_time AS TIMESTAMP)) AS t FROM post_feed
           WHERE id IS NOT NULL AND try_cast(_ingestion_time AS TIMESTAMP) IS NOT NULL GROUP BY id)
SELECT CAST(t AS DATE) AS first_date, count(*) AS new_ids FROM f GROUP BY 1
