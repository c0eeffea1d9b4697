SELECT first_channel, count(*) AS customers, count(*) FILTER (placed > 1) AS repeat_customers,
    round_even(1000 * repeat_customers / customers, 0) / 1000 AS repeat_rate
FROM (
    SELECT first(channel ORDER BY order_time, order_id) AS first_channel, count(*) AS placed
    FROM customer_orders
    GROUP BY customer_id
)
GROUP BY first_channel
