WITH labelled AS (
    SELECT *, CASE WHEN month(cohort) IN (1, 2) THEN 'A' WHEN month(cohort) IN (4, 5) THEN 'B' END AS label,
        CASE WHEN days_since <= 30 THEN amount END AS early_amount,
        count(early_amount) OVER (PARTITION BY customer_id) AS early_orders
    FROM customer_orders
),
compared AS (
    SELECT label AS cohort, count(DISTINCT customer_id) AS customers, sum(early_amount)::DOUBLE AS revenue_30d,
        revenue_30d / customers AS per_customer_30d,
        count(DISTINCT customer_id) FILTER (early_orders > 1) / customers AS repurchase_rate,
        avg(early_amount) AS aov, avg(early_amount) FILTER (channel = 'store') AS aov_store,
        avg(early_amount) FILTER (channel = 'web') AS aov_web,
        avg(early_amount) FILTER (channel = 'app') AS aov_app,
        sum(amount)::DOUBLE AS revenue_all, revenue_all / customers AS per_customer_all
    FROM labelled
    WHERE label IS NOT NULL
    GROUP BY label
)
SELECT compared.*,
    CASE WHEN abs(d) < 0.1 THEN 'kept' WHEN d > 0 THEN 'improved' WHEN d < 0 THEN 'worsened' END AS verdict
FROM compared, (
    SELECT round(max(per_customer_30d) FILTER (cohort = 'B')
        / nullif(max(per_customer_30d) FILTER (cohort = 'A'), 0) - 1, 12) AS d
    FROM compared
)
