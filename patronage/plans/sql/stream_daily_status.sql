SELECT created_at::DATE AS sale_date, count(*) AS n_items,
       count(*) FILTER (status = 'Cancelled') AS n_cancelled,
       count(*) FILTER (status = 'Returned') AS n_returned,
       count(status) - n_cancelled - n_returned AS n_valid,
       coalesce(sum(sale_price) FILTER (status NOT IN ('Cancelled', 'Returned')), 0)::DOUBLE
           AS revenue
FROM shop_order_items GROUP BY sale_date
