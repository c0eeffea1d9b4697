SELECT product_id, product_name, category, sum(quantity)::BIGINT AS units,
    coalesce(sum(quantity) FILTER (discount > 0), 0)::BIGINT AS discounted_units,
    units - discounted_units AS full_price_units, discounted_units / units AS discounted_share,
    sum(discount * quantity) / units AS weighted_discount, full_price_units >= 5 AS comparable
FROM net_lines
GROUP BY product_id, product_name, category
HAVING units >= 50 AND 5 * discounted_units >= 4 * units
