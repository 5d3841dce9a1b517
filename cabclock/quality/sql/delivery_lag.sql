SELECT vendorid, count(*) AS trip_count, count(*) FILTER (lag > 86400) AS late_count,
    quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.95) AS p95_lag
FROM (
    SELECT vendorid, (epoch_us(received_at) - epoch_us(tpep_pickup_datetime)) / 1e6 AS lag
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
)
GROUP BY vendorid
