-- uses: customer_segments
SELECT model_name, segment, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share
FROM (SELECT 'loyalty' AS model_name, loyalty_segment AS segment FROM customer_segments
      UNION ALL SELECT 'order_value', order_value_segment FROM customer_segments)
WHERE segment IS NOT NULL GROUP BY model_name, segment
