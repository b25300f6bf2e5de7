WITH per AS (SELECT run_id, count(*) AS "rows" FROM post_feed GROUP BY run_id),
j AS (SELECT run_id, "rows",
             median("rows") OVER (ORDER BY run_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS m,
             count(*) OVER (ORDER BY run_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS c
      FROM per)
SELECT run_id, "rows", CAST(m AS DOUBLE) AS trailing_median, CASE WHEN "rows" / m < 0.5 THEN 'low' ELSE 'high' END AS direction
FROM j WHERE c = 24 AND ("rows" / m < 0.5 OR "rows" / m > 2.0)
