WITH hours AS (
    SELECT run_id, pickup_hour, count(*) AS stored_rows,
        first(trip_count ORDER BY storage_id) AS trip_count
    FROM stored_counts
    GROUP BY ALL
), runs AS (
    SELECT run_id, sum(stored_rows)::BIGINT AS stored_rows, count(*) AS hour_count,
        sum(trip_count)::BIGINT AS trip_total, lag(run_id) OVER (ORDER BY run_id) AS previous_id
    FROM hours
    GROUP BY run_id
)
SELECT run_id, stored_rows, hour_count, trip_total,
    CASE WHEN previous_id IS NOT NULL THEN (
        SELECT count(*) FROM (
            SELECT pickup_hour FROM hours WHERE hours.run_id = runs.previous_id
            EXCEPT
            SELECT pickup_hour FROM hours WHERE hours.run_id = runs.run_id
        )
    ) END AS lost_hours,
    trip_total - lag(trip_total) OVER (ORDER BY run_id) AS total_change
FROM runs
