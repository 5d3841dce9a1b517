SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fare_sum,
    coalesce(sum(tip_amount) FILTER (isfinite(tip_amount)), 0) AS tip_sum,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_sum,
    sum(tip_amount) FILTER (by_card) / sum(fare_amount) FILTER (by_card) AS card_tip_rate
FROM (
    SELECT *, payment_type = 1 AND isfinite(fare_amount) AND fare_amount > 0
        AND isfinite(tip_amount) AS by_card
    FROM trips
)
GROUP BY ALL
