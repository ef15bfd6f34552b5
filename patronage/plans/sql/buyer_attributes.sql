SELECT id AS user_id, age AS user_age, gender AS user_gender,
       CASE country WHEN 'España' THEN 'Spain' WHEN 'Deutschland' THEN 'Germany'
            ELSE country END AS user_country,
       city AS user_city, traffic_source AS user_traffic_source
FROM shop_users
