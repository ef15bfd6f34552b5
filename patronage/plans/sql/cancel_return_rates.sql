-- uses: order_items_enriched
WITH spread AS (
    SELECT status,
           unnest(['all', 'month', 'product_category', 'product_brand', 'distribution_center',
                   'user_country', 'user_traffic_source']) AS dimension,
           unnest([NULL, strftime(created_at, '%Y-%m'), product_category, product_brand,
                   distribution_center, user_country, user_traffic_source]) AS dimension_value
    FROM order_items_enriched
)
SELECT dimension, dimension_value, count(*) AS n_items,
       count(*) FILTER (status = 'Cancelled') AS n_cancelled,
       count(*) FILTER (status = 'Returned') AS n_returned,
       n_cancelled / n_items AS cancel_rate, n_returned / n_items AS return_rate
FROM spread GROUP BY dimension, dimension_value
