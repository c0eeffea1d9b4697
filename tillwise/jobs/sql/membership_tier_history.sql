WITH spends AS (
    SELECT months.month, customer_id, sum(amount) AS spend
    FROM (SELECT range::DATE AS month FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH)) months
    JOIN net_lines ON net_lines.month <= months.month
    SEMI JOIN registered USING (customer_id)
    GROUP BY ALL
),
plans AS (
    SELECT 'percentile' AS plan, month, quantile_cont(spend::DOUBLE, [0.8, 0.95]) AS edges FROM spends GROUP BY month
    UNION ALL SELECT DISTINCT 'fixed', month, [300000, 1000000] FROM spends
)
SELECT *, lag(tier) OVER (PARTITION BY plan, customer_id ORDER BY month) AS previous_tier
FROM (
    SELECT plan, month, customer_id, spend::DOUBLE AS spend,
        CASE WHEN round(spend::DOUBLE, 6) <= round(edges[1], 6) THEN 'silver'
            WHEN round(spend::DOUBLE, 6) <= round(edges[2], 6) THEN 'gold' ELSE 'vip' END AS tier
    FROM spends
    JOIN plans USING (month)
)
