SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, cohort_size,
    sum(amount) / cohort_size AS revenue_per_customer, sum(margin) / cohort_size AS margin_per_customer,
    sum(revenue_per_customer) OVER so_far AS cumulative_revenue,
    sum(margin_per_customer) OVER so_far AS cumulative_margin
FROM customer_orders
JOIN (SELECT cohort, count(*) AS cohort_size FROM buyers GROUP BY cohort) USING (cohort)
GROUP BY cohort, month, cohort_size
WINDOW so_far AS (PARTITION BY cohort ORDER BY month)
