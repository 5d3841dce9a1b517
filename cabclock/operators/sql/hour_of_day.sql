SELECT tpep_pickup_datetime, hour(tpep_pickup_datetime)::INTEGER AS pickup_hour
FROM trips
