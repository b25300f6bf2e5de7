WITH snaps AS (SELECT DISTINCT run_id, run_ts FROM silver_history
               WHERE run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded')),
ord AS (SELECT run_id, run_ts, row_number() OVER (ORDER BY run_id) AS idx, lead(run_ts) OVER (ORDER BY run_id) AS next_ts FROM snaps),
r AS (SELECT h.id, h.user_id, h.title, h.body, o.idx, o.run_ts, o.next_ts
      FROM silver_history h JOIN ord o USING (run_id) WHERE h.id IS NOT NULL),
s AS (SELECT *, idx - dense_rank() OVER (PARTITION BY id, user_id, title, body ORDER BY idx) AS island FROM r)
SELECT id, user_id, title, body, arg_min_null(run_ts, idx) AS valid_from, arg_max_null(next_ts, idx) AS valid_to,
       arg_max_null(next_ts, idx) IS NULL AS is_current
FROM s GROUP BY id, user_id, title, body, island
