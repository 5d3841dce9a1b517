SELECT pickup_hour, trip_count,
    json_object('pickup_hour', pickup_hour, 'trip_count', trip_count)::VARCHAR AS doc
FROM stored_counts
WHERE pickup_hour = 19
ORDER BY run_id, storage_id
LIMIT 1
