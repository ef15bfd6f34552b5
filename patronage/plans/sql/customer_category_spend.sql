-- uses: purchases
SELECT email, product_category AS category, count(*) AS n_items,
       avg(price)::DOUBLE AS avg_item_value, sum(price)::DOUBLE AS spend
FROM purchases GROUP BY ALL
