SELECT batch_id, count(*) AS row_count,
    count(*) FILTER (tpep_pickup_datetime IS NULL) AS no_pickup_count,
    count(*) FILTER (received_at > first_received_at) AS resent_count,
    count(DISTINCT date_trunc('hour', tpep_pickup_datetime)) AS hours_touched
FROM (
    SELECT *, min(received_at) OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
            trip_distance, pickup_longitude, pickup_latitude, ratecodeid, store_and_fwd_flag,
            dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax,
            tip_amount, tolls_amount, improvement_surcharge, total_amount
    ) AS first_received_at
    FROM trips
)
GROUP BY batch_id
