SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    CASE
        WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
        WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
        WHEN tpep_dropoff_datetime <= tpep_pickup_datetime
            OR tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR THEN 'bad_duration'
        WHEN tpep_pickup_datetime > received_at THEN 'future'
        WHEN vendorid IS NULL OR passenger_count IS NULL OR trip_distance IS NULL
            OR pickup_longitude IS NULL OR pickup_latitude IS NULL OR ratecodeid IS NULL
            OR store_and_fwd_flag IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL
            OR payment_type IS NULL OR fare_amount IS NULL OR extra IS NULL OR mta_tax IS NULL
            OR tip_amount IS NULL OR tolls_amount IS NULL OR improvement_surcharge IS NULL
            OR total_amount IS NULL THEN 'missing_value'
        ELSE 'valid'
    END AS verdict,
    count(*) AS trip_count
FROM trips
GROUP BY ALL
