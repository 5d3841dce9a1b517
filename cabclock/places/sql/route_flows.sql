WITH hours AS (
    SELECT floor(pickup_longitude * 100)::INTEGER AS from_x,
        floor(pickup_latitude * 100)::INTEGER AS from_y,
        floor(dropoff_longitude * 100)::INTEGER AS to_x,
        floor(dropoff_latitude * 100)::INTEGER AS to_y,
        hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trips
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
        AND abs(pickup_longitude) <= 180 AND pickup_longitude <> 0
        AND abs(pickup_latitude) <= 90 AND pickup_latitude <> 0
        AND abs(dropoff_longitude) <= 180 AND dropoff_longitude <> 0
        AND abs(dropoff_latitude) <= 90 AND dropoff_latitude <> 0
    GROUP BY ALL
), routes AS (
    SELECT from_x, from_y, to_x, to_y, sum(trips)::BIGINT AS trip_count,
        first(pickup_hour ORDER BY trips DESC, pickup_hour) AS peak_hour
    FROM hours
    GROUP BY ALL
)
SELECT routes.*, coalesce(back.trip_count, 0) AS return_count
FROM routes
LEFT JOIN routes AS back
    ON back.from_x = routes.to_x AND back.from_y = routes.to_y
    AND back.to_x = routes.from_x AND back.to_y = routes.from_y
