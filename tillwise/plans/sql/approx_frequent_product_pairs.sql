SELECT product_a, product_b, pair_orders AS estimated_orders, total_orders
FROM product_pairs, (SELECT count(*) AS total_orders FROM net_orders)
WHERE pair_orders * 500 >= total_orders
