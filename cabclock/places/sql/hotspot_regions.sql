WITH RECURSIVE pickups AS (
    SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
        floor(pickup_longitude * 1000)::INTEGER AS cell_x,
        floor(pickup_latitude * 1000)::INTEGER AS cell_y
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
        AND abs(pickup_longitude) <= 180 AND pickup_longitude <> 0
        AND abs(pickup_latitude) <= 90 AND pickup_latitude <> 0
), busy AS (
    SELECT cell_x, cell_y, row_number() OVER (ORDER BY cell_x, cell_y) AS cell
    FROM pickups
    GROUP BY cell_x, cell_y
    QUALIFY count(*) > avg(count(*)) OVER ()
), touching AS (
    SELECT one.cell AS cell, other.cell AS neighbour
    FROM (SELECT *, cell_x + unnest([-1, 0, 1]) AS near_x FROM busy) AS one
    JOIN busy AS other ON other.cell_x = near_x AND abs(other.cell_y - one.cell_y) <= 1
), reached(origin, cell) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell) WHERE neighbour > origin
), members AS (
    SELECT cell_x, cell_y, min(origin) AS region FROM reached JOIN busy USING (cell) GROUP BY ALL
), hours AS (
    SELECT region, pickup_hour, count(*) AS trips
    FROM pickups JOIN members USING (cell_x, cell_y)
    GROUP BY ALL
)
SELECT cell_x AS region_x, cell_y AS region_y, cell_count, sum(trips)::BIGINT AS trip_count,
    first(pickup_hour ORDER BY trips DESC, pickup_hour) AS peak_hour
FROM hours
JOIN (SELECT region, count(*) AS cell_count FROM members GROUP BY ALL) USING (region)
JOIN busy ON cell = region
GROUP BY ALL
