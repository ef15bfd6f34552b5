-- uses: base_table_rules, base_table_cells
SELECT table_name, column_name, column_no::INT AS column_no,
       CASE data_type WHEN 'money' THEN 'decimal(10,2)' WHEN 'time' THEN 'timestamp_ntz'
            ELSE data_type END AS data_type,
       count(kind) AS n_rows, count(kind) - count(text) AS n_null, count(text) AS n_filled
FROM base_table_rules LEFT JOIN base_table_cells USING (table_name, column_name)
GROUP BY ALL
