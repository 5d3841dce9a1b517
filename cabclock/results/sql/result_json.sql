SELECT json_object('pickup_hour', pickup_hour, 'trip_count', trip_count)::VARCHAR AS doc
FROM stored_counts
