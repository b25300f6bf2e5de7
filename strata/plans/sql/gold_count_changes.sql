WITH c AS (SELECT run_id, user_id, max(post_count) AS post_count FROM gold_history WHERE user_id IS NOT NULL GROUP BY ALL),
runs AS (SELECT DISTINCT run_id FROM c),
pairs AS (SELECT run_id AS prev_run_id, lead(run_id) OVER (ORDER BY run_id) AS run_id FROM runs),
p AS (SELECT * FROM pairs WHERE run_id IS NOT NULL),
o AS (SELECT p.run_id, p.prev_run_id, c.user_id, c.post_count AS old_count FROM p JOIN c ON c.run_id = p.prev_run_id),
n AS (SELECT p.run_id, p.prev_run_id, c.user_id, c.post_count AS new_count FROM p JOIN c ON c.run_id = p.run_id)
SELECT coalesce(o.run_id, n.run_id) AS run_id, coalesce(o.prev_run_id, n.prev_run_id) AS prev_run_id,
       coalesce(o.user_id, n.user_id) AS user_id, o.old_count, n.new_count
FROM o FULL OUTER JOIN n ON o.run_id = n.run_id AND o.user_id = n.user_id
WHERE o.old_count IS DISTINCT FROM n.new_count
