WITH routes AS (
    SELECT floor(pickup_longitude * 100)::INTEGER AS from_x,
        floor(pickup_latitude * 100)::INTEGER AS from_y,
        floor(dropoff_longitude * 100)::INTEGER AS to_x,
        floor(dropoff_latitude * 100)::INTEGER AS to_y, count(*) AS estimated_count
    FROM trips
    WHERE abs(pickup_longitude) <= 180 AND pickup_longitude <> 0
        AND abs(pickup_latitude) <= 90 AND pickup_latitude <> 0
        AND abs(dropoff_longitude) <= 180 AND dropoff_longitude <> 0
        AND abs(dropoff_latitude) <= 90 AND dropoff_latitude <> 0
    GROUP BY ALL
)
SELECT *
FROM routes
QUALIFY estimated_count * 500 >= sum(estimated_count) OVER ()
