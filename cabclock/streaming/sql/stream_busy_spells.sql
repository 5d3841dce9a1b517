WITH pickups AS (
    SELECT floor(pickup_longitude * 100)::INTEGER AS cell_x,
        floor(pickup_latitude * 100)::INTEGER AS cell_y,
        tpep_pickup_datetime AS picked_up, count(*) AS trips
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
        AND abs(pickup_longitude) <= 180 AND pickup_longitude <> 0
        AND abs(pickup_latitude) <= 90 AND pickup_latitude <> 0
    GROUP BY ALL
), gaps AS (
    SELECT *,
        picked_up - lag(picked_up) OVER (PARTITION BY cell_x, cell_y ORDER BY picked_up) AS gap
    FROM pickups
), spells AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTE)
        OVER (PARTITION BY cell_x, cell_y ORDER BY picked_up) AS spell
    FROM gaps
)
SELECT cell_x, cell_y, min(picked_up) AS first_pickup, max(picked_up) AS last_pickup,
    sum(trips)::BIGINT AS trip_count
FROM spells
GROUP BY cell_x, cell_y, spell
HAVING trip_count >= 3
