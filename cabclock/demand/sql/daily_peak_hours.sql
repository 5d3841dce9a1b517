WITH hours AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date,
        hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_date,
    row_number() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC, pickup_hour)::INTEGER
        AS place,
    pickup_hour, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_date) AS day_share
FROM hours
QUALIFY place <= 3
