SELECT unnest(['n_orders', 'avg_days_to_order', 'avg_order_items', 'max_order_items',
               'avg_item_value', 'max_item_value', 'n_categories', 'fav_cat_purchases',
               'fav_cat_freq_strength', 'fav_cat_spending_strength']) AS feature
