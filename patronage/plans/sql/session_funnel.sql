WITH sessions AS (
    SELECT first(traffic_source ORDER BY sequence_number, id) AS traffic_source,
           min(sequence_number) FILTER (event_type = 'product') AS viewed,
           list(sequence_number) FILTER (event_type = 'cart') AS carts,
           list(sequence_number) FILTER (event_type = 'purchase') AS checkouts
    FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id
), with_cart AS (
    SELECT *, list_min([n FOR n IN carts IF n > viewed]) AS carted FROM sessions
)
SELECT traffic_source, count(*) AS n_sessions, count(viewed) AS n_viewed, count(carted) AS n_carted,
       count(*) FILTER (list_max(checkouts) > carted) AS n_purchased,
       n_purchased / n_sessions AS conversion
FROM with_cart GROUP BY traffic_source
