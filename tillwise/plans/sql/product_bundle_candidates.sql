SELECT row_number() OVER (ORDER BY pair_orders DESC, product_a, product_b)::INT AS position, product_pairs.*,
    a.product_name AS name_a, b.product_name AS name_b
FROM product_pairs
LEFT JOIN products a ON a.product_id = product_a
LEFT JOIN products b ON b.product_id = product_b
QUALIFY position <= 3
