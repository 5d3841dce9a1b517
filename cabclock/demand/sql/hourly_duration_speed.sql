SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count,
    quantile_cont(duration, 0.5) AS median_seconds, quantile_cont(duration, 0.9) AS p90_seconds,
    sum(trip_distance) / (sum(duration) / 3600) AS miles_per_hour
FROM (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration
    FROM trips
)
WHERE duration > 0 AND duration <= 10800 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL
