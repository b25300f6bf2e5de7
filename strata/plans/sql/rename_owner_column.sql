SELECT "userId" AS user_id, id, title, body, _ingestion_time, year, month, day, run_id FROM post_feed
