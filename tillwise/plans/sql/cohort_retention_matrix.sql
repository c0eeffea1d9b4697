SELECT cohort, months_since::INT AS months_since, count(DISTINCT customer_id) AS cohort_size,
    month(cohort) + months_since <= 6 AS observed,
    nullif(count(DISTINCT customer_id) FILTER (date_diff('month', cohort, month) = months_since), 0)
        AS active_customers,
    active_customers / cohort_size AS retention
FROM customer_orders, range(6) AS ages(months_since)
GROUP BY cohort, months_since
