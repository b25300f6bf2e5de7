WITH r AS (SELECT DISTINCT ON (run_id, layer) * FROM load_runs),
good AS (SELECT run_id FROM r GROUP BY run_id HAVING count(*) FILTER (WHERE status = 'succeeded') = 3),
bad AS (SELECT run_id, layer, status, error FROM r WHERE status <> 'succeeded'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY CASE layer WHEN 'bronze' THEN 0 WHEN 'silver' THEN 1 ELSE 2 END) = 1)
SELECT b.run_id, b.layer AS failed_layer, b.status, b.error,
       (SELECT min(g.run_id) FROM good g WHERE g.run_id > b.run_id) AS next_good_run
FROM bad b
