WITH g AS (SELECT path, line_no, line, CASE WHEN json_valid(line) THEN line ELSE '0' END AS safe
           FROM bronze_lines WHERE trim(line) <> ''),
l AS (SELECT path, line_no, line, json_type(safe) = 'OBJECT' AS obj, safe FROM g),
t AS (SELECT *,
        CASE WHEN obj THEN json_type(safe, '$.userId') END AS tu, CASE WHEN obj THEN json_type(safe, '$.id') END AS ti,
        CASE WHEN obj THEN json_extract_string(safe, '$.userId') END AS vu, CASE WHEN obj THEN json_extract_string(safe, '$.id') END AS vi,
        CASE WHEN obj THEN json_type(safe, '$.title') END AS tt, CASE WHEN obj THEN json_type(safe, '$.body') END AS tb,
        CASE WHEN obj THEN json_type(safe, '$._ingestion_time') END AS ts
      FROM l),
r AS (SELECT path, line_no, line,
        CASE WHEN NOT obj THEN 'malformed'
             WHEN ti IS NULL OR ti = 'NULL' THEN 'no_id'
             WHEN (tu IS NOT NULL AND tu <> 'NULL' AND NOT (tu IN ('BIGINT', 'UBIGINT') AND try_cast(vu AS INTEGER) IS NOT NULL))
               OR (ti <> 'NULL' AND NOT (ti IN ('BIGINT', 'UBIGINT') AND try_cast(vi AS INTEGER) IS NOT NULL))
               OR coalesce(tt NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(tb NOT IN ('VARCHAR', 'NULL'), false)
               OR coalesce(ts NOT IN ('VARCHAR', 'NULL'), false) THEN 'bad_type' END AS reason
      FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
