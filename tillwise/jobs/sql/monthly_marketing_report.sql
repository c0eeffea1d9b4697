WITH calendar AS (
    SELECT range::DATE AS month FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH)
),
sales AS (
    SELECT month, sum(amount) AS revenue, avg(amount) FILTER (channel = 'store') AS aov_store,
        avg(amount) FILTER (channel = 'web') AS aov_web, avg(amount) FILTER (channel = 'app') AS aov_app
    FROM net_orders
    GROUP BY month
),
newcomers AS (SELECT month, sum(amount) AS new_revenue FROM customer_orders WHERE month = cohort GROUP BY month),
retention AS (
    SELECT (cohort + INTERVAL 1 MONTH)::DATE AS month,
        count(DISTINCT customer_id) FILTER (date_diff('month', cohort, order_time) = 1)
            / count(DISTINCT customer_id) AS m1_retention
    FROM customer_orders
    GROUP BY cohort
),
funnel AS (
    SELECT date_trunc('month', event_time)::DATE AS month,
        nullif(count(DISTINCT session_id) FILTER (event_type = 'purchase'), 0)
            / nullif(count(DISTINCT session_id) FILTER (event_type = 'view'), 0) AS funnel_rate
    FROM web_logs
    GROUP BY ALL
)
SELECT month, coalesce(revenue, 0)::DOUBLE AS net_revenue, aov_store, aov_web, aov_app,
    coalesce(new_revenue, 0) / nullif(revenue, 0) AS new_customer_share, m1_retention, funnel_rate
FROM calendar
LEFT JOIN sales USING (month)
LEFT JOIN newcomers USING (month)
LEFT JOIN retention USING (month)
LEFT JOIN funnel USING (month)
