WITH early AS (
    SELECT first_time + INTERVAL 90 DAYS <= '2024-06-30' AS eligible,
        sum(margin) FILTER (days_since <= 90) AS margin
    FROM customer_orders
    GROUP BY customer_id, first_time
)
SELECT count(*) AS customers, count(*) FILTER (eligible) AS eligible_customers,
    count(*) FILTER (NOT eligible) AS censored_customers, avg(margin) FILTER (eligible) AS mean_margin_90d
FROM early
