WITH ends AS (
    SELECT tpep_pickup_datetime AS seen_at, pickup_longitude AS longitude,
        pickup_latitude AS latitude, true AS is_pickup
    FROM trips
    UNION ALL
    SELECT tpep_dropoff_datetime, dropoff_longitude, dropoff_latitude, false FROM trips
)
SELECT floor(longitude * 100)::INTEGER AS cell_x, floor(latitude * 100)::INTEGER AS cell_y,
    hour(seen_at)::INTEGER AS hour_of_day,
    count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
    dropoffs - pickups AS net_inflow
FROM ends
WHERE seen_at IS NOT NULL
    AND abs(longitude) <= 180 AND longitude <> 0 AND abs(latitude) <= 90 AND latitude <> 0
GROUP BY cell_x, cell_y, hour_of_day
