-- uses: order_items_enriched
WITH timed AS (
    SELECT distribution_center, date_trunc('month', created_at)::DATE AS sale_month,
           (epoch_us(shipped_at) - epoch_us(created_at)) / 3.6e9 AS shipping,
           (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 AS delivery
    FROM order_items_enriched
)
SELECT distribution_center, sale_month, count(*) AS n_items,
       count(*) FILTER (shipping < 0 OR delivery < 0) AS n_backwards,
       median(shipping) FILTER (shipping >= 0) AS ship_hours_median,
       quantile_cont(shipping, 0.9) FILTER (shipping >= 0) AS ship_hours_p90,
       median(delivery) FILTER (delivery >= 0) AS delivery_hours_median,
       quantile_cont(delivery, 0.9) FILTER (delivery >= 0) AS delivery_hours_p90
FROM timed GROUP BY ALL
