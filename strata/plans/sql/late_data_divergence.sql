WITH rows AS (SELECT *, try_cast(_ingestion_time AS TIMESTAMP) AS ts FROM post_feed WHERE id IS NOT NULL),
lastrun AS (SELECT id, max(run_id) AS r FROM rows GROUP BY id),
inc AS (
  SELECT rows.id, title, _ingestion_time, body FROM rows JOIN lastrun l ON rows.id = l.id AND rows.run_id = l.r
  QUALIFY row_number() OVER (PARTITION BY rows.id ORDER BY ts DESC NULLS LAST, title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1),
"full" AS (
  SELECT id, title, _ingestion_time, body FROM rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, run_id DESC, title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1)
SELECT i.id, i.title AS incremental_title, f.title AS full_title, i._ingestion_time AS incremental_stamp, f._ingestion_time AS full_stamp
FROM inc i JOIN "full" f USING (id)
WHERE i.title IS DISTINCT FROM f.title OR i.body IS DISTINCT FROM f.body
