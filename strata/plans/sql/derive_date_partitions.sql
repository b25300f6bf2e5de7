SELECT fetch_id, strftime(requested_at AT TIME ZONE 'UTC', '%Y') AS year, strftime(requested_at AT TIME ZONE 'UTC', '%m') AS month,
       strftime(requested_at AT TIME ZONE 'UTC', '%d') AS day FROM api_payloads
