WITH rows AS (SELECT * FROM post_feed WHERE id IS NOT NULL AND "userId" IS NOT NULL),
firsts AS (
  SELECT id, "userId" AS first_owner FROM rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY try_cast(_ingestion_time AS TIMESTAMP) ASC NULLS LAST, run_id ASC, "userId" ASC) = 1)
SELECT r.id, list_sort(list(DISTINCT r."userId")) AS owners, any_value(f.first_owner) AS first_owner
FROM rows r JOIN firsts f USING (id) GROUP BY r.id HAVING count(DISTINCT r."userId") >= 2
