WITH bodies AS (
    SELECT file_id, line
    FROM trip_lines
    WHERE regexp_matches(line, '[^\x00- ]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
), corrections AS (
    SELECT file_id, file_name,
        lag(file_id) OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS replaced_file_id
    FROM trip_files
    WHERE file_id IN (SELECT file_id FROM bodies)
    QUALIFY replaced_file_id IS NOT NULL
), new_lines AS (
    SELECT file_id, line FROM corrections JOIN bodies USING (file_id)
), old_lines AS (
    SELECT corrections.file_id, line
    FROM corrections JOIN bodies ON bodies.file_id = replaced_file_id
), fates AS (
    SELECT file_id, 'kept' AS fate FROM (FROM new_lines INTERSECT ALL FROM old_lines)
    UNION ALL SELECT file_id, 'added' FROM (FROM new_lines EXCEPT ALL FROM old_lines)
    UNION ALL SELECT file_id, 'dropped' FROM (FROM old_lines EXCEPT ALL FROM new_lines)
)
SELECT corrections.*,
    count(*) FILTER (fate = 'kept') AS kept_lines,
    count(*) FILTER (fate = 'added') AS added_lines,
    count(*) FILTER (fate = 'dropped') AS dropped_lines
FROM corrections JOIN fates USING (file_id)
GROUP BY ALL
