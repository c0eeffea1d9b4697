SELECT *, round_even(1000 * net_revenue / nullif(sum(net_revenue) OVER (), 0), 0) / 1000 AS revenue_share,
    row_number() OVER (ORDER BY net_revenue DESC, channel) = 1 AS is_best
FROM (
    SELECT channel, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        round_even(sum(amount)::DOUBLE, 0) AS net_revenue, round_even(sum(amount) / count(*), 0) AS aov
    FROM net_orders
    GROUP BY channel
)
