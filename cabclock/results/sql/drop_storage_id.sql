SELECT pickup_hour, trip_count
FROM stored_counts
