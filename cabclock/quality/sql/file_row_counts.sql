SELECT file_id, file_name, greatest(count(line) - 1, 0) AS row_count, row_count = 0 AS is_empty
FROM trip_files
LEFT JOIN (SELECT * FROM trip_lines WHERE regexp_matches(line, '[^\x00- ]')) USING (file_id)
GROUP BY file_id, file_name
