SELECT email, id, age, gender,
       CASE country WHEN 'España' THEN 'Spain' WHEN 'Deutschland' THEN 'Germany'
            ELSE country END AS country,
       city, traffic_source,
       min(account.created_at) OVER (PARTITION BY email) AS created_at,
       count(*) OVER (PARTITION BY email) AS n_accounts
FROM shop_users account
QUALIFY row_number() OVER (PARTITION BY email ORDER BY account.created_at DESC, id DESC) = 1
