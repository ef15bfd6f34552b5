-- uses: merged_accounts, purchases
SELECT customer.id,
       (row_number() OVER (PARTITION BY email ORDER BY item.created_at, item.id))::INT AS entry_no,
       order_id, product_name, product_department AS department, product_category AS category,
       product_brand AS brand, sale_price, item.created_at
FROM purchases item JOIN merged_accounts customer USING (email)
