WITH waits AS (
    SELECT first(channel ORDER BY order_time, order_id) AS first_channel, list(order_time ORDER BY order_time) AS t,
        floor(epoch(coalesce(t[2], TIMESTAMP '2024-07-01') - t[1]) / 86400)::INT AS days
    FROM customer_headers
    GROUP BY customer_id
),
life_table AS (
    SELECT first_channel, days,
        sum(count(*)) OVER (PARTITION BY first_channel ORDER BY days DESC)::BIGINT AS at_risk,
        count(t[2]) AS repurchased, count(*) - repurchased AS censored
    FROM waits
    GROUP BY first_channel, days
)
SELECT *, product(1 - repurchased / at_risk) OVER (PARTITION BY first_channel ORDER BY days) AS still_waiting
FROM life_table
