SELECT "userId", id, title, body, _ingestion_time, year, month, day, run_id
FROM post_feed
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY try_cast(_ingestion_time AS TIMESTAMP) DESC NULLS LAST, run_id DESC NULLS LAST,
           title DESC NULLS LAST, body DESC NULLS LAST, "userId" DESC NULLS LAST) = 1
