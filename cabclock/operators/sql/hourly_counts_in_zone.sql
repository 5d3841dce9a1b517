SELECT hour(timezone('America/St_Johns', timezone('UTC', tpep_pickup_datetime)))::INTEGER
        AS pickup_hour,
    count(*) AS trip_count
FROM trips
GROUP BY ALL
