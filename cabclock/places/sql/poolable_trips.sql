-- Per pickup hour, the distinct trips with another within 300 seconds and 500 metres at both ends.
WITH rides AS (
    SELECT row_number() OVER () AS id, time, radians(a) AS from_east, radians(b) AS from_north,
        radians(c) AS to_east, radians(d) AS to_north
    FROM (
        SELECT DISTINCT tpep_pickup_datetime AS time, pickup_longitude AS a, pickup_latitude AS b,
            dropoff_longitude AS c, dropoff_latitude AS d
        FROM trips
        WHERE time IS NOT NULL AND abs(a) <= 180 AND abs(b) <= 90 AND abs(c) <= 180 AND abs(d) <= 90
            AND 0 NOT IN (a, b, c, d)
        ORDER BY ALL
    )
), partnered AS (
    SELECT DISTINCT one.id
    FROM rides AS one JOIN rides AS other
        ON other.time BETWEEN one.time - INTERVAL 300 SECOND AND one.time + INTERVAL 300 SECOND
    WHERE one.id <> other.id AND 2 * 6371000 * asin(sqrt(least(1, greatest(
        sin((one.from_north - other.from_north) / 2) ^ 2 + cos(one.from_north)
            * cos(other.from_north) * sin((one.from_east - other.from_east) / 2) ^ 2,
        sin((one.to_north - other.to_north) / 2) ^ 2 + cos(one.to_north)
            * cos(other.to_north) * sin((one.to_east - other.to_east) / 2) ^ 2)))) <= 500
)
SELECT hour(time)::INTEGER AS pickup_hour, count(*) AS trip_count,
    count(partnered.id) AS poolable_count, poolable_count / trip_count AS poolable_share
FROM rides LEFT JOIN partnered ON rides.id = partnered.id
GROUP BY 1
