WITH split AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS fields
    FROM trip_lines
    WHERE regexp_matches(line, '[^\x00- ]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
), texts AS (
    SELECT field_no, fields[field_no] AS text
    FROM (SELECT fields, unnest(range(1, 20)) AS field_no FROM split)
), checked AS (
    SELECT field_no, text IS NULL AS is_missing, text IS NOT NULL AND CASE
        WHEN field_no IN (1, 4, 8, 12)
            THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN field_no IN (2, 3)
            THEN try_cast(trim(text)[:10] AS DATE) IS NOT NULL AND regexp_full_match(trim(text),
                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        WHEN field_no = 9 THEN true
        ELSE regexp_full_match(trim(text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    END AS is_readable
    FROM texts
), named AS (
    SELECT unnest(range(1, 20)) AS field_no, unnest([
        'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'pickup_longitude', 'pickup_latitude', 'ratecodeid', 'store_and_fwd_flag',
        'dropoff_longitude', 'dropoff_latitude', 'payment_type', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount'
    ]) AS field_name
)
SELECT field_no::INTEGER AS field_no, field_name,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing AND NOT is_readable) AS unreadable_count,
    count(*) FILTER (is_readable) AS readable_count
FROM named LEFT JOIN checked USING (field_no)
GROUP BY ALL
