WITH numbered AS (
    SELECT vendorid, tpep_pickup_datetime AS picked_up, tpep_dropoff_datetime AS dropped_off,
        total_amount, coalesce(total_amount < 0, false) AS is_void,
        row_number() OVER (PARTITION BY vendorid, picked_up, dropped_off, total_amount) AS turn
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT hour(coalesce(trip.picked_up, void.picked_up))::INTEGER AS pickup_hour,
    count(trip.turn) AS trip_count,
    count(trip.turn + void.turn) AS cancelled_count,
    count(*) FILTER (trip.turn IS NULL) AS unmatched_voids,
    count(*) FILTER (void.turn IS NULL) AS net_count
FROM (SELECT * FROM numbered WHERE NOT is_void) AS trip
FULL JOIN (SELECT * FROM numbered WHERE is_void) AS void
    ON trip.vendorid IS NOT DISTINCT FROM void.vendorid AND trip.picked_up = void.picked_up
    AND trip.dropped_off IS NOT DISTINCT FROM void.dropped_off
    AND trip.total_amount = -void.total_amount AND trip.turn = void.turn
GROUP BY ALL
