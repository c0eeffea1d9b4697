WITH timed AS (SELECT order_id, channel, hour(order_time)::INT AS hour FROM net_orders)
SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY count(order_id) DESC, hour)::INT AS position,
    hour, count(order_id) AS orders
FROM (FROM (SELECT DISTINCT channel FROM timed), (SELECT DISTINCT hour FROM timed))
LEFT JOIN timed USING (channel, hour)
GROUP BY channel, hour
QUALIFY position <= 3
