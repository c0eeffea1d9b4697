WITH firsts AS (
    SELECT *, coalesce(lead(days_since) OVER in_turn <= 30, false) AS came_back
    FROM customer_orders
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY order_time, order_id)
    QUALIFY row_number() OVER in_turn = 1 AND order_time < '2024-06-01'
),
main_categories AS (
    SELECT order_id, category
    FROM net_lines
    WHERE category IS NOT NULL
    GROUP BY order_id, category
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, category) = 1
),
traits AS (
    SELECT 'channel' AS dimension, channel AS value, came_back FROM firsts
    UNION ALL SELECT 'category', category, came_back FROM firsts JOIN main_categories USING (order_id)
    UNION ALL SELECT 'discounted', discounted::VARCHAR, came_back FROM firsts
)
SELECT dimension, value, count(*) AS customers, count(*) FILTER (came_back) AS converted,
    converted / customers AS conversion_rate
FROM traits
GROUP BY dimension, value
