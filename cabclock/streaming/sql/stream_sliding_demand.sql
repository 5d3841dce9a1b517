SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(lead) AS window_start,
    vendorid, count(*) AS trip_count, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS lead FROM trips)
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
