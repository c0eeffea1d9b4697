WITH banded AS (
    SELECT * FROM net_orders LEFT JOIN registered USING (customer_id) WHERE channel IN ('app', 'web')
),
terms AS (
    SELECT avg(amount) FILTER (channel = 'app') * count(*) FILTER (channel = 'web')
        / nullif(sum(count(*) FILTER (channel = 'web')) OVER (), 0) AS term
    FROM banded
    WHERE age_band IS NOT NULL
    GROUP BY age_band
),
sides AS (
    SELECT channel, count(*) AS orders, avg(amount) AS aov,
        count(customer_id) / nullif(count(DISTINCT customer_id), 0) AS orders_per_customer,
        count(*) - count(age_band) AS unbanded_orders,
        CASE channel WHEN 'web' THEN aov ELSE (SELECT coalesce(sum(term), 0) FROM terms) END AS adjusted_aov
    FROM banded
    GROUP BY channel
)
SELECT *, (
    SELECT (round(app.aov - web.aov, 6) > 0) <> (round(app.adjusted_aov - web.aov, 6) > 0)
    FROM sides app, sides web
    WHERE app.channel = 'app' AND web.channel = 'web'
) AS reversal
FROM sides
