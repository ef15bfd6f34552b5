-- uses: customer_segments, users_enriched
WITH spends AS (
    SELECT loyalty_segment, order_value_segment, n_orders * avg_order_value AS value
    FROM customer_segments JOIN users_enriched USING (id, n_orders)
    WHERE loyalty_segment IS NOT NULL AND order_value_segment IS NOT NULL
), described AS (
    SELECT loyalty_segment, order_value_segment, count(value) AS n_values, avg(value) AS mean,
           round(stddev_samp(value), 9) AS std, min(value) AS minimum,
           quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3, max(value) AS maximum
    FROM spends GROUP BY ALL
)
SELECT *, (row_number() OVER (
           ORDER BY n_values DESC, round(mean, 6) DESC, loyalty_segment, order_value_segment))::INT
           AS pair_rank,
       pair_rank <= 10 AS in_top_ten, loyalty_segment NOT LIKE 'New%' AS established
FROM described
