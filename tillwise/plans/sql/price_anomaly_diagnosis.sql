SELECT product_id, product_name, category, cost, list_price, anomaly, median_unit_price,
    coalesce(median_unit_price < cost, false) AS below_cost, fix_priority
FROM products
LEFT JOIN (
    SELECT product_id, round(median(unit_price), 3) AS median_unit_price FROM ledger GROUP BY product_id
) USING (product_id)
LEFT JOIN (
    SELECT product_id, row_number() OVER (ORDER BY cost DESC, product_id)::INT AS fix_priority
    FROM products
    WHERE anomaly <> 'normal'
    QUALIFY fix_priority <= 10
) USING (product_id)
