SELECT month, sum(amount)::DOUBLE AS gross_revenue,
    coalesce(sum(amount) FILTER (is_net), 0)::DOUBLE AS net_revenue,
    coalesce(sum(amount) FILTER (NOT is_net), 0)::DOUBLE AS excluded_revenue,
    count(DISTINCT order_id) AS gross_orders, count(DISTINCT order_id) FILTER (is_net) AS net_orders,
    round_even(sum(amount) / count(*), 0) AS mean_line_amount
FROM ledger
GROUP BY month
