SELECT month, count(DISTINCT customer_id) AS customers, count(*) AS orders,
    count(*) / nullif(customers, 0) AS orders_per_customer, avg(amount) AS aov,
    sum(amount)::DOUBLE AS net_revenue
FROM net_orders
GROUP BY month
