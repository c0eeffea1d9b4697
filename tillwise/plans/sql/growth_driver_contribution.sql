WITH monthly AS (
    SELECT month, count(DISTINCT customer_id) AS heads,
        [heads, count(*) / nullif(heads, 0), avg(amount), sum(amount)::DOUBLE] AS factors
    FROM net_orders
    GROUP BY month
),
ends AS (
    SELECT place, ['customers', 'orders_per_customer', 'aov', 'net_revenue'][place] AS factor,
        first(factors[place] ORDER BY month) AS first_value, last(factors[place] ORDER BY month) AS last_value
    FROM monthly, range(1, 5) AS places(place)
    GROUP BY place
),
changes AS (
    SELECT *, last_value / nullif(first_value, 0) - 1 AS change,
        CASE WHEN change > -1 THEN ln(1 + change) END AS log_growth
    FROM ends
)
SELECT factor, first_value, last_value, change,
    log_growth / (SELECT nullif(log_growth, 0) FROM changes WHERE place = 4) AS contribution,
    change IS NOT NULL AND place = (
        SELECT place FROM changes WHERE place < 4 ORDER BY round(change, 12) DESC NULLS LAST, place LIMIT 1
    ) AS is_driver
FROM changes
