-- uses: users_enriched, purchase_history
WITH customers AS (
    SELECT *, IF(id IN (SELECT id FROM purchase_history), [1], NULL) AS order_items,
           NULL::VARCHAR AS loyalty_segment, NULL::VARCHAR AS order_value_segment,
           NULL::VARCHAR AS category_choice_segment, NULL::VARCHAR AS lifetime_status
    FROM users_enriched
), counted AS (
    SELECT {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'total': count(*)}
    FROM customers
), listed AS (
    SELECT to_json(counted) AS figures, json_keys(figures) AS names FROM counted
)
SELECT names[place] AS column_name, place::INT AS column_no,
       MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'DOUBLE': 'double', 'VARCHAR': 'string',
            'TIMESTAMP': 'timestamp_ntz', 'INTEGER[]': 'array'
       }[json_extract_string(figures, '$.' || column_name || '.kind')] AS data_type,
       json_extract(figures, '$.' || column_name || '.total')::BIGINT AS n_rows,
       n_rows - json_extract(figures, '$.' || column_name || '.filled')::BIGINT AS n_null,
       n_rows - n_null AS n_filled
FROM listed, generate_series(1, len(names)) places(place)
