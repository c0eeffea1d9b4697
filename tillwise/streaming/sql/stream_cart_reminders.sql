WITH carts AS (
    SELECT DISTINCT log_id, customer_id, product_id, event_time AS cart_time,
        event_time + INTERVAL 24 HOURS AS remind_at
    FROM web_logs
    WHERE event_type = 'cart' AND customer_id IS NOT NULL
)
SELECT *
FROM carts
WHERE remind_at < (SELECT max(event_time) FROM web_logs) AND NOT EXISTS (
    FROM web_logs w
    WHERE event_type = 'purchase' AND w.customer_id = carts.customer_id
        AND event_time BETWEEN cart_time AND remind_at
)
