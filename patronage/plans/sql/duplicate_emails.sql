SELECT email, count(*) AS n_rows FROM shop_users GROUP BY email HAVING n_rows > 1
