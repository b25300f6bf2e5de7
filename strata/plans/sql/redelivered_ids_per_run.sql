WITH per AS (SELECT run_id, id, count(*) AS n FROM post_feed GROUP BY run_id, id),
firsts AS (SELECT id, min(run_id) AS f FROM per WHERE id IS NOT NULL GROUP BY id)
SELECT p.run_id, sum(p.n)::BIGINT AS row_count,
       count(p.id) AS distinct_ids,
       count(*) FILTER (WHERE p.id IS NOT NULL AND p.n > 1) AS repeated_in_run,
       count(*) FILTER (WHERE p.id IS NOT NULL AND p.run_id > f.f) AS seen_before
FROM per p LEFT JOIN firsts f ON p.id = f.id GROUP BY p.run_id
