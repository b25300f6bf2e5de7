WITH r AS (SELECT id, run_id, _ingestion_time, try_cast(_ingestion_time AS TIMESTAMP) AS ts FROM post_feed
           WHERE id IS NOT NULL AND try_cast(_ingestion_time AS TIMESTAMP) IS NOT NULL),
last_run AS (SELECT id, max(run_id) AS last_run_id FROM r GROUP BY id),
last_stamp AS (SELECT r.id, max(r.ts) AS ls FROM r JOIN last_run l ON r.id = l.id AND r.run_id = l.last_run_id GROUP BY r.id),
newest AS (SELECT id, max(ts) AS ns FROM r GROUP BY id),
newest_run AS (SELECT r.id, min(r.run_id) AS nr FROM r JOIN newest n ON r.id = n.id AND r.ts = n.ns GROUP BY r.id)
SELECT l.id, l.last_run_id,
       (SELECT min(x._ingestion_time) FROM r x WHERE x.id = l.id AND x.ts = s.ls) AS last_run_stamp,
       nr.nr AS newest_run_id,
       (SELECT min(x._ingestion_time) FROM r x WHERE x.id = l.id AND x.ts = n.ns) AS newest_stamp
FROM last_run l JOIN last_stamp s USING (id) JOIN newest n USING (id) JOIN newest_run nr USING (id)
WHERE s.ls < n.ns
