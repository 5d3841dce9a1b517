WITH pickups AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trip_count
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT hour_start, coalesce(trip_count, 0) AS trip_count
    FROM (SELECT DISTINCT hour_start::DATE + to_hours(unnest(range(24))) AS hour_start FROM pickups)
    LEFT JOIN pickups USING (hour_start)
)
SELECT hour_start, trip_count,
    sum(trip_count) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)::BIGINT
        AS trailing_24h,
    (SELECT trip_count FROM hours AS past
        WHERE past.hour_start = hours.hour_start - INTERVAL 168 HOUR) AS week_before
FROM hours
