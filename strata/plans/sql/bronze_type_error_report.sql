WITH o AS (SELECT line FROM (SELECT * REPLACE (CASE WHEN json_valid(line) THEN line ELSE '0' END AS line) FROM bronze_lines WHERE trim(line) <> '') WHERE json_type(line) = 'OBJECT'),
fields AS (SELECT unnest(['userId', 'id', 'title', 'body', '_ingestion_time']) AS field),
c AS (
  SELECT f.field, json_type(o.line, '$."' || f.field || '"') AS t,
         json_extract_string(o.line, '$."' || f.field || '"') AS v
  FROM o CROSS JOIN fields f)
SELECT field,
  count(*) FILTER (WHERE t IS NOT NULL) AS present_lines,
  count(*) FILTER (WHERE t = 'NULL') AS null_lines,
  count(*) FILTER (WHERE field IN ('userId', 'id') AND t IS NOT NULL AND t <> 'NULL'
                   AND NOT (t IN ('BIGINT', 'UBIGINT') AND try_cast(v AS INTEGER) IS NOT NULL)) AS bad_type_lines,
  count(*) FILTER (WHERE t IS NULL) AS missing_lines
FROM c GROUP BY field
