WITH firsts AS (
    SELECT customer_id, order_id, order_time AS first_time
    FROM ledger_orders
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_time, order_id) = 1
        AND order_time < '2024-04-01'
),
depths AS (
    SELECT order_id, round(CASE WHEN sum(quantity) > 0 THEN sum(discount * quantity) / sum(quantity)
        ELSE avg(discount) END, 12) AS intensity
    FROM ledger
    GROUP BY order_id
),
followed AS (
    SELECT CASE WHEN intensity = 0 THEN 'none' WHEN intensity <= 0.1 THEN 'low' ELSE 'high' END AS band,
        bool_or(floor(epoch(order_time - first_time) / 86400) BETWEEN 1 AND 90) AS repurchased,
        avg(discounted::INT) FILTER (order_time > first_time) AS later_use
    FROM firsts
    JOIN depths USING (order_id)
    JOIN ledger_orders USING (customer_id)
    WHERE intensity BETWEEN 0 AND 1
    GROUP BY customer_id, intensity
)
SELECT band, count(*) AS customers, count(*) FILTER (repurchased) AS repurchasers,
    repurchasers / customers AS repurchase_rate, avg(later_use) FILTER (repurchased) AS discount_use
FROM followed
GROUP BY band
