SELECT row_number() OVER (ORDER BY score DESC, product_id)::INT AS position, product_id, score,
    product_name, category, price
FROM interest
LEFT JOIN products USING (product_id)
QUALIFY position <= 20
