WITH split AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS fields
    FROM trip_lines
    WHERE regexp_matches(line, '[^\x00- ]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
)
SELECT file_id, line_no,
    CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND fields[2] NOT LIKE '0000%' THEN try_cast(fields[2] AS TIMESTAMP) END AS pickup_time,
    hour(pickup_time)::INTEGER AS pickup_hour
FROM split
