WITH f AS (
  SELECT path, any_value(year) AS year, any_value(month) AS month, any_value(day) AS day, count(*) AS lines,
         count(*) FILTER (WHERE trim(line) = '') AS blank_lines,
         count(*) FILTER (WHERE trim(line) <> '' AND json_type(CASE WHEN json_valid(line) THEN line ELSE '0' END) <> 'OBJECT') AS malformed_lines,
         min(landed_at) AS landed_at, string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM bronze_lines GROUP BY path),
firsts AS (SELECT content, arg_min(path, (landed_at, path)) AS first_path FROM f GROUP BY content)
SELECT f.path, f.year, f.month, f.day, f.lines, f.blank_lines, f.malformed_lines, f.landed_at,
       CASE WHEN x.first_path <> f.path THEN x.first_path END AS duplicate_of
FROM f JOIN firsts x USING (content)
