SELECT * EXCLUDE (batch_id, received_at), min(received_at) AS first_received_at, count(*) AS copies
FROM trips
GROUP BY ALL
