WITH pickups AS (
    SELECT isodow(tpep_pickup_datetime)::INTEGER AS weekday, tpep_pickup_datetime::DATE AS day,
        hour(tpep_pickup_datetime)::INTEGER AS pickup_hour
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
), weekdays AS (
    SELECT weekday, count(DISTINCT day) AS dates, count(*) AS total FROM pickups GROUP BY ALL
)
SELECT weekday, pickup_hour, count(*) AS trip_count,
    count(*) / dates AS mean_per_day, count(*) / total AS day_share
FROM pickups JOIN weekdays USING (weekday)
GROUP BY weekday, pickup_hour, dates, total
