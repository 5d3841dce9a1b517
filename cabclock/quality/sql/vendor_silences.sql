WITH pickups AS (
    SELECT vendorid, tpep_pickup_datetime AS picked_up
    FROM trips
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), pauses AS (
    SELECT vendorid, lag(picked_up) OVER (PARTITION BY vendorid ORDER BY picked_up) AS silent_from,
        picked_up AS silent_until
    FROM pickups
    QUALIFY silent_until > silent_from + INTERVAL 3 HOUR
)
SELECT pauses.*, count(*) AS other_trips
FROM pauses
JOIN pickups
    ON picked_up > silent_from AND picked_up < silent_until AND pickups.vendorid <> pauses.vendorid
GROUP BY ALL
