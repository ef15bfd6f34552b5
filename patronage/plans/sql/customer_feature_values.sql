-- uses: users_enriched
SELECT id, orders, feature, value
FROM (
    SELECT id, n_orders AS orders, epoch_us(COLUMNS('created_at|_timestamp')) / 1e6,
           COLUMNS('^age$|days|^n_|_items$|_value$|^fav_cat_')::DOUBLE
    FROM users_enriched
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, orders))))
