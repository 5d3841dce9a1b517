WITH cells AS (
    SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
        floor(pickup_longitude * 100)::INTEGER AS cell_x,
        floor(pickup_latitude * 100)::INTEGER AS cell_y, count(*) AS trip_count
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
        AND abs(pickup_longitude) <= 180 AND pickup_longitude <> 0
        AND abs(pickup_latitude) <= 90 AND pickup_latitude <> 0
    GROUP BY ALL
)
SELECT pickup_hour,
    row_number() OVER (PARTITION BY pickup_hour ORDER BY trip_count DESC, cell_x, cell_y)::INTEGER
        AS place,
    cell_x, cell_y, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_hour) AS hour_share
FROM cells
QUALIFY place <= 10
