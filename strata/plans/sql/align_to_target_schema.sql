SELECT "userId" AS user_id, id, title, body, _ingestion_time, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS updated_at FROM post_feed
