WITH firsts AS (
    SELECT customer_id, channel, order_time, lead(order_time) OVER history AS second_time
    FROM customer_orders
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_time, order_id)
    QUALIFY row_number() OVER history = 1
),
weakest AS (
    SELECT channel, count(*) FILTER (second_time < order_time + INTERVAL 31 DAY) / count(*) AS rate
    FROM firsts
    WHERE order_time < '2024-06-01'
    GROUP BY channel
    ORDER BY rate, channel
    LIMIT 1
)
SELECT count(*) AS buyers, (SELECT count(*) FROM registered) AS registered_customers,
    (SELECT count(*) FROM firsts ANTI JOIN registered USING (customer_id)) AS buyer_only,
    (SELECT count(*) FROM registered ANTI JOIN firsts USING (customer_id)) AS master_only,
    count(*) FILTER (second_time IS NULL) AS single_order_customers,
    count(*) FILTER (order_time >= '2024-06-01') AS left_out_customers,
    (SELECT channel FROM weakest) AS weakest_channel, (SELECT rate FROM weakest) AS weakest_rate,
    (SELECT count(*) FROM net_lines WHERE cost IS NULL) AS lines_without_cost
FROM firsts
