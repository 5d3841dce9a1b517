WITH gaps AS (
    SELECT vendorid, tpep_pickup_datetime::DATE AS pickup_date,
        CASE WHEN isfinite(total_amount) AND isfinite(fare_amount) AND isfinite(extra)
            AND isfinite(mta_tax) AND isfinite(tip_amount) AND isfinite(tolls_amount)
            AND isfinite(improvement_surcharge)
        THEN abs(total_amount
            - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge))
        END AS gap
    FROM trips
)
SELECT vendorid, pickup_date, count(*) AS trip_count,
    count(*) FILTER (gap IS NULL) AS unchecked_count,
    count(*) FILTER (gap > 0.005) AS mismatch_count,
    coalesce(sum(gap) FILTER (gap > 0.005), 0) AS gap_sum
FROM gaps
GROUP BY ALL
