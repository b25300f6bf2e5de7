SELECT id, count(*) AS deliveries, count(DISTINCT run_id) AS runs,
       count(DISTINCT coalesce(title, chr(1) || 'null') || chr(0) || coalesce(body, chr(1) || 'null')) AS versions,
       count(DISTINCT "userId") AS owners
FROM post_feed WHERE id IS NOT NULL GROUP BY id
