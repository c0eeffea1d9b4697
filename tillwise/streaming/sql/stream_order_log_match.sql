SELECT order_time::DATE AS order_date, count(*) AS orders, count(*) FILTER (tracked) AS matched_orders,
    count(*) - matched_orders AS unmatched_orders, matched_orders / count(*) AS match_rate
FROM (
    SELECT order_time, EXISTS (
        FROM web_logs w
        WHERE event_type = 'purchase' AND w.customer_id = h.customer_id AND event_time::DATE = order_time::DATE
    ) AS tracked
    FROM customer_headers h
    WHERE channel = 'web'
)
GROUP BY order_date
