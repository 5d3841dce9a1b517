WITH pickups AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trip_count
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT hour_start, coalesce(trip_count, 0) AS trip_count
    FROM (SELECT DISTINCT hour_start::DATE + to_hours(unnest(range(24))) AS hour_start FROM pickups)
    LEFT JOIN pickups USING (hour_start)
), centred AS (
    SELECT *, median(trip_count) OVER (PARTITION BY isodow(hour_start), hour(hour_start))
        AS usual_count
    FROM hours
)
SELECT *,
    median(abs(trip_count - usual_count)) OVER (PARTITION BY isodow(hour_start), hour(hour_start))
        AS spread,
    (trip_count - usual_count) / greatest(spread, 1) AS score
FROM centred
QUALIFY abs(score) > 4
