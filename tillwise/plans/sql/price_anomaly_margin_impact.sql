SELECT coalesce(anomaly, 'total') AS anomaly, count(*) AS products,
    coalesce(sum(traded), 0)::DOUBLE AS traded_margin, coalesce(sum(list_price - cost), 0) AS master_margin
FROM products
LEFT JOIN (
    SELECT product_id, sum(quantity * (unit_price::DECIMAL(24, 2) - cost::DECIMAL(24, 2))) AS traded
    FROM ledger
    GROUP BY product_id
) USING (product_id)
GROUP BY ROLLUP (anomaly)
