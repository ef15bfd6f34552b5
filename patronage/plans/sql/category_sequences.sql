-- uses: purchases, order_gaps
WITH buyers AS (
    SELECT email FROM order_gaps WHERE order_no = 2
), steps AS (
    SELECT DISTINCT email, order_no, product_category AS category
    FROM purchases JOIN order_gaps USING (email, order_id) JOIN buyers USING (email)
    WHERE category IS NOT NULL
), ones AS (
    SELECT email, category AS a, min(order_no) AS reached FROM steps GROUP BY ALL
), twos AS (
    SELECT email, a, category AS b, min(order_no) AS reached
    FROM ones JOIN steps USING (email) WHERE order_no > ones.reached GROUP BY email, a, b
), lasts AS (
    SELECT email, category AS c, max(order_no) AS last_no FROM steps GROUP BY ALL
), supported AS (
    SELECT a, b, NULL AS c FROM twos
    UNION ALL SELECT a, b, c FROM twos JOIN lasts USING (email) WHERE last_no > reached
)
SELECT a AS first_category, b AS second_category, c AS third_category, count(*) AS n_customers,
       count(*) / (SELECT count(*) FROM buyers) AS support
FROM supported GROUP BY a, b, c
HAVING count(*) >= 2 AND 100 * count(*) >= (SELECT count(*) FROM buyers)
