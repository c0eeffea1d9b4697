SELECT customer_id, frequency AS orders, monetary::DOUBLE AS revenue_ltv, margin::DOUBLE AS margin_ltv,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS position,
    position <= count(*) OVER () // 10 AS top_tenth
FROM buyers
