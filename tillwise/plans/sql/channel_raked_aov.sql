WITH RECURSIVE eligible AS (
    SELECT *
    FROM net_orders
    JOIN registered USING (customer_id)
    WHERE channel IN ('app', 'web') AND age_group IS NOT NULL AND city IS NOT NULL
),
raked AS (
    SELECT 0 AS step, age_group, city, count(*) FILTER (channel = 'app') AS app_orders,
        count(*) FILTER (channel = 'web') AS web_orders, avg(amount) FILTER (channel = 'app') AS aov,
        1::DOUBLE AS weight
    FROM eligible
    GROUP BY age_group, city
    UNION ALL
    SELECT step + 1, age_group, city, app_orders, web_orders, aov, weight * coalesce(
        sum(web_orders) OVER same_level / nullif(sum(web_orders) OVER (), 0)
            * sum(weight * app_orders) OVER () / nullif(sum(weight * app_orders) OVER same_level, 0), 0)
    FROM raked
    WHERE step < 40
    WINDOW same_level AS (PARTITION BY CASE step % 2 WHEN 0 THEN age_group ELSE city END)
)
SELECT age_group, city, app_orders, weight, aov,
    sum(weight * app_orders * aov) OVER () / nullif(sum(weight * app_orders) OVER (), 0) AS raked_aov
FROM raked
WHERE step = 40 AND app_orders > 0
