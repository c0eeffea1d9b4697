WITH plans AS (
    SELECT 'percentile' AS plan, quantile_cont(monetary::DOUBLE, [0.8, 0.95]) AS edges FROM members
    UNION ALL SELECT 'fixed', [300000, 1000000]
),
placed AS (
    SELECT plan, monetary, CASE WHEN monetary <= round(edges[1], 6) THEN 'silver'
        WHEN monetary <= round(edges[2], 6) THEN 'gold' ELSE 'vip' END AS tier
    FROM members, plans
)
SELECT plan, tier, count(*) AS customers, sum(monetary)::DOUBLE AS revenue,
    revenue / (SELECT nullif(sum(monetary), 0) FROM members) AS coverage,
    revenue * CASE tier WHEN 'silver' THEN 0.01 WHEN 'gold' THEN 0.03 ELSE 0.05 END AS budget,
    sum(budget) OVER (PARTITION BY plan) AS plan_budget
FROM placed
GROUP BY plan, tier
