SELECT hour(ts)::INTEGER AS pickup_hour, count(*) AS trip_count
FROM events
GROUP BY ALL
