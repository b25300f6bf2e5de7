WITH safe AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), body AS raw FROM api_payloads),
v AS (
  SELECT p.*, CAST(p.requested_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
    status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')), true) AS ok
  FROM safe p)
SELECT fetch_date, count(*) AS fetches, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS rejected,
       coalesce(sum(json_array_length(body)) FILTER (WHERE ok), 0)::BIGINT AS records,
       count(DISTINCT raw) FILTER (WHERE ok) AS distinct_bodies
FROM v GROUP BY fetch_date
