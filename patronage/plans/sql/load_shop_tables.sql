-- uses: csv_record_fields
WITH RECURSIVE checked AS (
    SELECT record_id, table_name, max(value) FILTER (column_no = 1) AS key,
           CASE WHEN count(text) > count(value) THEN 'bad_value'
                WHEN bool_or(required AND text IS NULL) THEN 'missing_required'
                WHEN bool_or(length(text) > max_length) THEN 'too_long' END AS fault
    FROM csv_record_fields GROUP BY record_id, table_name
), firsts AS (
    SELECT table_name AS parent, key AS value, min(record_id) AS first_id
    FROM checked WHERE fault IS NULL GROUP BY ALL
), links AS (
    SELECT record_id, first_id AS parent_id
    FROM csv_record_fields LEFT JOIN firsts USING (parent, value)
    WHERE parent IS NOT NULL AND value IS NOT NULL
), orphans AS (
    SELECT record_id FROM links WHERE parent_id IS NULL
    UNION SELECT links.record_id FROM links JOIN orphans ON orphans.record_id = parent_id
)
SELECT record_id, target_table,
       CASE WHEN table_name IS NULL THEN 'malformed'
            WHEN fault IS NOT NULL THEN fault
            WHEN record_id NOT IN (SELECT first_id FROM firsts) THEN 'duplicate_key'
            WHEN record_id IN (SELECT record_id FROM orphans) THEN 'missing_parent'
            ELSE 'loaded' END AS verdict,
       IF(fault IS NULL, key, NULL)::BIGINT AS row_key
FROM shop_csv_records LEFT JOIN checked USING (record_id)
WHERE record_no != 1
