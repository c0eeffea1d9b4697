WITH closed AS (
    SELECT order_id, try_cast(order_datetime AS TIMESTAMP) AS order_time,
        coalesce(status NOT IN ('canceled', 'returned'), true) AS is_net,
        quantity * unit_price::DECIMAL(24, 5) * (1 - discount::DECIMAL(9, 5)) AS amount
    FROM latest_items
    JOIN latest_orders USING (order_id)
    WHERE unit_price IS NOT NULL AND strftime(order_time, '%Y-%m-%d %H:%M:%S') = order_datetime
        AND order_time >= '2024-01-01' AND order_time < '2024-07-01'
)
SELECT date_trunc('month', order_time)::DATE AS month, sum(amount)::DOUBLE AS gross_revenue,
    coalesce(sum(amount) FILTER (is_net), 0)::DOUBLE AS net_revenue,
    coalesce(sum(amount) FILTER (NOT is_net), 0)::DOUBLE AS excluded_revenue,
    count(DISTINCT order_id) FILTER (is_net) AS net_orders
FROM closed
GROUP BY ALL
