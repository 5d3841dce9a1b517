WITH asked AS (
    SELECT DISTINCT request_id, requested_at,
        CASE WHEN regexp_full_match(hour_text, '[0-9]+') AND try_cast(hour_text AS DOUBLE) <= 23
            THEN hour_text::DOUBLE::INTEGER END AS pickup_hour
    FROM hour_requests
), answers AS (
    SELECT pickup_hour, first(trip_count ORDER BY run_id, storage_id) AS trip_count
    FROM stored_counts
    GROUP BY ALL
)
SELECT request_id, pickup_hour,
    CASE WHEN pickup_hour IS NULL THEN 'bad_hour' WHEN trip_count IS NULL THEN 'not_found'
        ELSE 'ok' END AS status,
    trip_count
FROM asked LEFT JOIN answers USING (pickup_hour)
