WITH o AS (
  SELECT path, landed_at,
         CASE WHEN json_type(line, '$._ingestion_time') = 'VARCHAR'
              THEN try_cast(json_extract_string(line, '$._ingestion_time') AS TIMESTAMP) END AS ts
  FROM (SELECT * REPLACE (CASE WHEN json_valid(line) THEN line ELSE '0' END AS line) FROM bronze_lines WHERE trim(line) <> '') WHERE json_type(line) = 'OBJECT'),
f AS (SELECT path, min(ts) AS stamp_time, min(landed_at) AS landed_at FROM o GROUP BY path HAVING min(ts) IS NOT NULL)
SELECT path, stamp_time, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(stamp_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM f WHERE epoch_us(landed_at) - epoch_us(stamp_time) > 3600000000
