WITH restated AS (
    SELECT order_id, try_cast(order_datetime AS TIMESTAMP) AS order_time,
        quantity * unit_price::DECIMAL(24, 5) * (1 - discount::DECIMAL(9, 5)) AS amount
    FROM (FROM latest_items UNION FROM order_items ANTI JOIN latest_items USING (order_item_id))
    JOIN (FROM latest_orders UNION FROM shop_orders ANTI JOIN latest_orders USING (order_id)) USING (order_id)
    WHERE unit_price IS NOT NULL AND strftime(order_time, '%Y-%m-%d %H:%M:%S') = order_datetime
        AND order_time >= '2024-01-01' AND order_time < '2024-07-01'
        AND coalesce(status NOT IN ('canceled', 'returned'), true)
)
SELECT date_trunc('month', order_time)::DATE AS month,
    coalesce(sum(amount) FILTER (booked), 0)::DOUBLE AS revenue_before,
    coalesce(sum(amount) FILTER (NOT booked), 0)::DOUBLE AS revenue_after,
    count(DISTINCT order_id) FILTER (booked) AS orders_before,
    count(DISTINCT order_id) FILTER (NOT booked) AS orders_after
FROM (SELECT *, false AS booked FROM restated UNION ALL SELECT order_id, order_time, amount, true FROM net_lines)
GROUP BY ALL
