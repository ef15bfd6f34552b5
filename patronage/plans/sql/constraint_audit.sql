-- uses: base_table_rules, base_table_cells
WITH cells AS (
    SELECT * FROM base_table_rules LEFT JOIN base_table_cells USING (table_name, column_name)
), known AS (
    SELECT DISTINCT table_name AS parent, text, true AS found FROM cells WHERE column_no = 1
)
SELECT table_name, column_name, 'primary_key' AS rule_name, count(kind) AS n_rows,
       count(kind) - count(DISTINCT text) AS violations
FROM cells WHERE column_no = 1 GROUP BY ALL
UNION ALL
SELECT table_name, column_name, IF(required, 'not_null', 'unit_expected'), count(kind),
       count(kind) - count(text)
FROM cells WHERE required OR column_name = 'inventory_item_id' GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'max_length', count(kind),
       count(*) FILTER (length(text) > max_length)
FROM cells WHERE max_length IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'foreign_key', count(kind), count(text) - count(found)
FROM cells LEFT JOIN known USING (parent, text) WHERE parent IS NOT NULL GROUP BY ALL
