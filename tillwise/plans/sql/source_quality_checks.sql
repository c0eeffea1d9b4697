WITH findings AS (
    SELECT 'shop_orders' AS source, count(*) AS copies, MAP {
        'bad_datetime': order_id IN (SELECT order_id FROM timed_headers WHERE order_time IS NULL),
        'no_lines': order_id NOT IN (SELECT order_id FROM order_items),
        'unknown_customer': customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
    } AS rules
    FROM shop_orders GROUP BY order_id, customer_id, order_datetime, channel, status
    UNION ALL
    SELECT 'order_items', count(*), MAP {
        'null_unit_price': unit_price IS NULL,
        'unknown_order': order_id NOT IN (SELECT order_id FROM shop_orders),
        'unknown_product': product_id NOT IN (SELECT product_id FROM shop_products)
    }
    FROM order_items GROUP BY order_item_id, order_id, product_id, quantity, unit_price, discount
    UNION ALL
    SELECT 'web_logs', count(*), MAP {'anonymous': customer_id IS NULL}
    FROM web_logs GROUP BY log_id, customer_id, event_time, event_type, product_id, session_id
    UNION ALL
    SELECT 'shop_customers', count(*), MAP {'bad_birth_date': age IS NULL}
    FROM shop_customers JOIN registered USING (customer_id) GROUP BY customer_id, age
    UNION ALL
    SELECT 'shop_products', count(*), MAP {'padded_category': bool_or(typed.category <> products.category)}
    FROM shop_products typed JOIN products USING (product_id) GROUP BY product_id
),
checked(source, names) AS (
    VALUES ('shop_orders', ['bad_datetime', 'no_lines', 'unknown_customer']),
        ('order_items', ['null_unit_price', 'unknown_order', 'unknown_product']), ('web_logs', ['anonymous']),
        ('shop_customers', ['bad_birth_date']), ('shop_products', ['padded_category'])
)
SELECT source, rule, count(copies) AS rows_checked, count(*) FILTER (rules[rule]) AS violations
FROM (SELECT source, unnest(names) AS rule FROM checked)
LEFT JOIN findings USING (source)
GROUP BY source, rule
UNION ALL
SELECT source, 'repeated_row', coalesce(sum(copies), 0)::BIGINT, coalesce(sum(copies - 1), 0)::BIGINT
FROM checked
LEFT JOIN findings USING (source)
GROUP BY source
