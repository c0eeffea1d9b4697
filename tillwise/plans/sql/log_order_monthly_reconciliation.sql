WITH sides AS (
    SELECT true AS booked, customer_id, order_time::DATE AS day FROM net_orders WHERE channel = 'web'
    UNION ALL
    SELECT false, customer_id, event_time::DATE FROM web_logs
    WHERE event_type = 'purchase' AND customer_id IS NOT NULL
)
SELECT coalesce(strftime(day, '%Y-%m'), 'total') AS period, count(*) FILTER (booked) AS orders,
    count(DISTINCT customer_id) FILTER (booked) AS order_customers,
    count(DISTINCT (customer_id, day)) FILTER (booked AND customer_id IS NOT NULL) AS order_customer_days,
    count(*) FILTER (NOT booked) AS purchase_events,
    count(DISTINCT customer_id) FILTER (NOT booked) AS log_customers,
    count(DISTINCT (customer_id, day)) FILTER (NOT booked) AS log_customer_days
FROM sides
GROUP BY ROLLUP (strftime(day, '%Y-%m'))
