WITH marked AS (
    SELECT *, trip_count IS DISTINCT FROM lag(trip_count) OVER in_order AS is_change
    FROM stored_counts
    WINDOW in_order AS (PARTITION BY pickup_hour ORDER BY run_id, storage_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_change)
        OVER (PARTITION BY pickup_hour ORDER BY run_id, storage_id) AS version_no
    FROM marked
), versions AS (
    SELECT pickup_hour, version_no, trip_count, count(*) AS stored_rows,
        first(stored_at ORDER BY run_id, storage_id) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY pickup_hour ORDER BY version_no) AS valid_to
FROM versions
