WITH hours AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trip_count
    FROM trips
    GROUP BY ALL
)
SELECT recent.hour_start, recent.trip_count, coalesce(sum(past.trip_count), 0) / 8 AS expected_count
FROM hours AS recent
LEFT JOIN hours AS past
    ON past.hour_start >= '2024-01-01' AND past.hour_start < '2024-02-26'
    AND isodow(past.hour_start) = isodow(recent.hour_start)
    AND hour(past.hour_start) = hour(recent.hour_start)
WHERE recent.hour_start >= '2024-02-26'
GROUP BY recent.hour_start, recent.trip_count
HAVING recent.trip_count >= greatest(5, 2 * expected_count)
