SELECT product_department, product_category, product_brand, count(*) AS n_units,
       count(DISTINCT product_id) AS product_id_count_distinct, min(cost) AS cost_min,
       max(cost) AS cost_max, avg(cost)::DOUBLE AS cost_avg,
       round(stddev_samp(cost), 9) AS cost_stddev,
       avg(product_retail_price)::DOUBLE AS product_retail_price_avg
FROM shop_inventory_items WHERE sold_at IS NOT NULL GROUP BY ALL HAVING count(*) > 1
