WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS holders
    FROM (SELECT DISTINCT order_id, category FROM net_lines)
),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS pair_orders,
        count(*) / n AS support, a.holders * b.holders / n AS expected_orders,
        count(*) * n / (a.holders * b.holders) AS lift
    FROM held a
    JOIN held b ON a.order_id = b.order_id AND a.category < b.category, (SELECT count(*) AS n FROM net_orders)
    GROUP BY a.category, b.category, a.holders, b.holders, n
)
SELECT row_number() OVER (ORDER BY lift DESC, category_a, category_b)::INT AS position, *
FROM pairs
QUALIFY position <= 10
