WITH s AS (SELECT DISTINCT id, user_id FROM silver_history WHERE id IS NOT NULL AND run_id = (SELECT max(h.run_id) FROM silver_history h
            WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
f AS (SELECT p.id, p."userId", s.user_id AS silver_user_id FROM post_feed p JOIN s ON p.id = s.id
      WHERE p."userId" IS NOT NULL AND p."userId" IS DISTINCT FROM s.user_id)
SELECT id, silver_user_id, list_sort(list(DISTINCT "userId")) AS other_owners, count(*) AS other_deliveries
FROM f GROUP BY id, silver_user_id
