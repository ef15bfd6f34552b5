-- uses: csv_record_fields, load_shop_tables
WITH records AS (
    SELECT record_id, list(value ORDER BY column_no) AS v
    FROM csv_record_fields JOIN load_shop_tables USING (record_id)
    WHERE table_name = 'shop_users' AND verdict = 'loaded' GROUP BY record_id
)
SELECT record_id, v[1]::BIGINT AS id, v[2] AS first_name, v[3] AS last_name, v[4] AS email,
       v[5]::INT AS age, v[6] AS gender, v[7] AS state, v[8] AS street_address,
       v[9] AS postal_code, v[10] AS city, v[11] AS country, v[12]::DOUBLE AS latitude,
       v[13]::DOUBLE AS longitude, v[14] AS traffic_source, v[15]::TIMESTAMP AS created_at
FROM records
