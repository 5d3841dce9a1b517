-- Per cell and dropoff hour, the seconds until the next pickup there, if within an hour.
WITH ends AS (
    SELECT floor(east * 100)::INTEGER AS cell_x, floor(north * 100)::INTEGER AS cell_y, time, starts
    FROM (
        SELECT pickup_longitude AS east, pickup_latitude AS north, tpep_pickup_datetime AS time,
            true AS starts
        FROM trips
        UNION ALL
        SELECT dropoff_longitude, dropoff_latitude, tpep_dropoff_datetime, false FROM trips
    )
    WHERE time IS NOT NULL AND abs(east) <= 180 AND east <> 0 AND abs(north) <= 90 AND north <> 0
), waits AS (
    SELECT dropoff.*, (epoch_us(pickup.time) - epoch_us(dropoff.time)) / 1e6 AS wait
    FROM (FROM ends WHERE NOT starts) AS dropoff
    ASOF LEFT JOIN (FROM ends WHERE starts) AS pickup
        ON dropoff.cell_x = pickup.cell_x AND dropoff.cell_y = pickup.cell_y
            AND dropoff.time < pickup.time
)
SELECT cell_x, cell_y, hour(time)::INTEGER AS dropoff_hour, count(*) AS dropoff_count,
    count(*) FILTER (wait <= 3600) AS followed_count, avg(wait) FILTER (wait <= 3600) AS mean_wait,
    median(wait) FILTER (wait <= 3600) AS median_wait
FROM waits GROUP BY ALL
