WITH s AS (SELECT id, title, body FROM silver_history WHERE id IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
           AND run_id = (SELECT max(h.run_id) FROM silver_history h
             WHERE h.run_id IN (SELECT run_id FROM load_runs WHERE layer = 'silver' AND status = 'succeeded'))),
g AS (SELECT title, body, min(id) AS group_id, count(DISTINCT id) AS group_size FROM s GROUP BY title, body HAVING count(DISTINCT id) >= 2)
SELECT DISTINCT s.id, g.group_id, g.group_size FROM s JOIN g USING (title, body)
