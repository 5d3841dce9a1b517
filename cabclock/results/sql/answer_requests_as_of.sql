WITH asked AS (
    SELECT DISTINCT request_id, requested_at,
        CASE WHEN regexp_full_match(hour_text, '[0-9]+') AND try_cast(hour_text AS DOUBLE) <= 23
            THEN hour_text::DOUBLE::INTEGER END AS pickup_hour
    FROM hour_requests
)
SELECT request_id, asked.pickup_hour,
    CASE WHEN asked.pickup_hour IS NULL THEN 'bad_hour' WHEN run_id IS NULL THEN 'not_found'
        ELSE 'ok' END AS status,
    run_id, trip_count, (epoch_us(requested_at) - epoch_us(stored_at)) / 1e6 AS age_seconds
FROM asked
LEFT JOIN stored_counts AS kept
    ON asked.pickup_hour = kept.pickup_hour AND stored_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY stored_at DESC, storage_id DESC) = 1
