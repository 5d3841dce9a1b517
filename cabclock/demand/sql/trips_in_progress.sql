WITH rides AS (
    SELECT tpep_pickup_datetime AS picked_up, tpep_dropoff_datetime AS dropped_off
    FROM trips
    WHERE dropped_off > picked_up AND dropped_off <= picked_up + INTERVAL 24 HOUR
), hours AS (
    SELECT hour_start, count(*) AS active_trips,
        sum(epoch_us(least(dropped_off, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(picked_up, hour_start))) / 1e6 AS busy_seconds
    FROM (
        SELECT *, unnest(range(date_trunc('hour', picked_up), dropped_off, INTERVAL 1 HOUR))
            AS hour_start
        FROM rides
    )
    GROUP BY hour_start
), levels AS (
    SELECT date_trunc('hour', instant) AS hour_start, sum(step) OVER (ORDER BY instant) AS level
    FROM (
        SELECT picked_up AS instant, 1 AS step FROM rides
        UNION ALL SELECT dropped_off, -1 FROM rides
        UNION ALL SELECT hour_start, 0 FROM hours
    )
)
SELECT hours.*, max(level)::BIGINT AS peak_trips
FROM hours JOIN levels USING (hour_start)
GROUP BY ALL
