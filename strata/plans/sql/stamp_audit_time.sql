SELECT *, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS updated_at FROM post_feed
