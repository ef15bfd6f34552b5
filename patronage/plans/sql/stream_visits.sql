WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
              + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM shop_events WHERE user_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS visit
    FROM marked
)
SELECT user_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS n_events,
       count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM numbered GROUP BY user_id, visit
