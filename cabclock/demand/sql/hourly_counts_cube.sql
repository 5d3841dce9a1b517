SELECT grouping(pickup_hour, vendorid, payment_type)::INTEGER AS rolled_up,
    pickup_hour, vendorid, payment_type, count(*) AS trip_count
FROM (SELECT *, hour(tpep_pickup_datetime)::INTEGER AS pickup_hour FROM trips)
GROUP BY CUBE (pickup_hour, vendorid, payment_type)
HAVING count(*) > 0
