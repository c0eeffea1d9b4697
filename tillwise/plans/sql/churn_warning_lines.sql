WITH silent AS (
    SELECT count(*) AS placed, DATE '2024-07-01' - max(order_time)::DATE AS recency
    FROM customer_headers
    GROUP BY customer_id
),
drawn AS (
    SELECT (round_even(quantile_cont(days, 0.75) / 10, 0) * 10)::INT AS warning_days,
        round(quantile_cont(days, 0.9), 6) AS churn_days
    FROM header_gaps
)
SELECT warning_days, churn_days, count(recency) AS customers,
    count(*) FILTER (placed = 1) AS single_order_customers,
    sum((recency > warning_days)::INT)::BIGINT AS past_warning,
    sum((recency > churn_days)::INT)::BIGINT AS past_churn, count(*) FILTER (recency <= 30) AS censored_customers
FROM drawn
LEFT JOIN silent ON true
GROUP BY warning_days, churn_days
