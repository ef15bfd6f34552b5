-- uses: purchases
WITH placed AS (
    SELECT email, order_id, min(created_at) AS created_at, count(*)::INT AS n_order_items,
           sum(price)::DOUBLE AS order_value
    FROM purchases GROUP BY ALL
)
SELECT email, order_id, (row_number() OVER in_time)::INT AS order_no, created_at, n_order_items,
       order_value, date_sub('day', lag(created_at) OVER in_time, created_at)::INT AS days_to_order
FROM placed
WINDOW in_time AS (PARTITION BY email ORDER BY created_at, order_id)
