SELECT pickup_hour, trip_count
FROM stored_counts
WHERE pickup_hour = 19
