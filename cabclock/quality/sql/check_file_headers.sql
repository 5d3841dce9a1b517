WITH headers AS (
    SELECT file_id, list_transform(
        string_split(first(line ORDER BY line_no), ','),
        lambda name: translate(trim(name, ' "' || chr(65279)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS given
    FROM trip_lines
    WHERE regexp_matches(line, '[^\x00- ]')
    GROUP BY file_id
), compared AS (
    SELECT file_id, given, [
        'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'pickup_longitude', 'pickup_latitude', 'ratecodeid', 'store_and_fwd_flag',
        'dropoff_longitude', 'dropoff_latitude', 'payment_type', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount'
    ] AS wanted
    FROM trip_files LEFT JOIN headers USING (file_id)
)
SELECT file_id,
    CASE WHEN given IS NULL THEN 'missing' WHEN given = wanted THEN 'ok'
        WHEN len(given) = 19 AND list_has_all(given, wanted) THEN 'reordered'
        ELSE 'unknown' END AS status,
    len(list_filter(range(1, 20), lambda i: given[i] IS DISTINCT FROM wanted[i]))::INTEGER
        AS wrong_positions
FROM compared
