-- uses: base_table_rules
WITH split AS (
    SELECT record_id, target_table AS table_name,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
    FROM shop_csv_records
    WHERE record_no != 1
      AND regexp_full_match(record_text || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),)*')
), texts AS (
    SELECT * EXCLUDE (raw),
           IF(raw[column_no][1] = '"', replace(raw[column_no][2:-2], '""', '"'),
              nullif(raw[column_no], '')) AS text
    FROM split JOIN base_table_rules USING (table_name)
    WHERE len(raw) = width
)
SELECT *, CASE
    WHEN data_type = 'string' THEN text
    WHEN data_type = 'time' THEN TRY_CAST(regexp_extract(text,
        '^(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)( UTC|[+-]\d\d:\d\d)?$', 1)
        AS TIMESTAMP)::VARCHAR
    WHEN NOT regexp_full_match(text, '-?\d+(\.\d+)?') THEN NULL
    WHEN data_type = 'money' THEN TRY_CAST(text AS DECIMAL(10, 2))::VARCHAR
    WHEN data_type = 'double' THEN IF(isfinite(TRY_CAST(text AS DOUBLE)), text, NULL)
    WHEN contains(text, '.')
         AND NOT (table_name = 'shop_events' AND column_name = 'user_id' AND text LIKE '%.0')
        THEN NULL
    WHEN data_type = 'int' THEN TRY_CAST(text AS INT)::VARCHAR
    ELSE TRY_CAST(text AS BIGINT)::VARCHAR END AS value
FROM texts
