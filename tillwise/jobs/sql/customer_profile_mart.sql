WITH site AS (
    SELECT customer_id, count(DISTINCT session_id) AS sessions, max(event_time) AS last_seen
    FROM web_logs
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
origins AS (
    SELECT customer_id, first(channel ORDER BY order_time, order_id) AS first_channel
    FROM customer_orders
    GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, category AS top_category
    FROM net_lines
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, r.customer_id IS NOT NULL AS registered, age, coalesce(frequency, 0) AS orders,
    coalesce(monetary, 0)::DOUBLE AS revenue, coalesce(margin, 0)::DOUBLE AS margin, first_channel, recency,
    top_category, coalesce(sessions, 0) AS sessions, last_seen
FROM registered r
FULL JOIN buyers USING (customer_id)
FULL JOIN site USING (customer_id)
LEFT JOIN origins USING (customer_id)
LEFT JOIN favourites USING (customer_id)
