WITH gaps AS (
    SELECT floor(epoch(order_time - lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time)) / 86400)
        AS days
    FROM customer_orders
),
thresholds AS (
    SELECT DISTINCT unnest([60, 90, 120, p75, p90]) AS threshold_days, p75, p90
    FROM (
        SELECT floor(round(quantile_cont(days, 0.75), 6))::INT AS p75,
            floor(round(quantile_cont(days, 0.9), 6))::INT AS p90
        FROM gaps
    )
)
SELECT threshold_days, coalesce(threshold_days = p75, false) AS is_p75,
    coalesce(threshold_days = p90, false) AS is_p90, count(recency) AS customers,
    count(*) FILTER (recency > threshold_days) AS churned, churned / nullif(customers, 0) AS churn_rate
FROM thresholds
LEFT JOIN buyers ON true
WHERE threshold_days IS NOT NULL
GROUP BY threshold_days, p75, p90
