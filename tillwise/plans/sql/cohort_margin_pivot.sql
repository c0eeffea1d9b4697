WITH curve AS (
    SELECT cohort, cohort_size, 'month_' || date_diff('month', cohort, month) AS heading,
        sum(sum(margin)) OVER (PARTITION BY cohort ORDER BY month) / cohort_size AS cumulative
    FROM customer_orders
    JOIN (SELECT cohort, count(*) AS cohort_size FROM buyers GROUP BY cohort) USING (cohort)
    GROUP BY cohort, month, cohort_size
)
PIVOT curve ON heading IN ('month_0', 'month_1', 'month_2', 'month_3', 'month_4', 'month_5') USING max(cumulative)
