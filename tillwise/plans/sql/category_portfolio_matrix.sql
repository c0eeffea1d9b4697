WITH figures AS (
    SELECT category, sum(amount) FILTER (is_net) AS revenue, sum(margin) FILTER (is_net) AS earned,
        round(earned / revenue, 13) AS margin_rate,
        count(DISTINCT order_id) FILTER (status = 'returned')
            / count(DISTINCT order_id) FILTER (status IS DISTINCT FROM 'canceled') AS return_rate
    FROM ledger
    WHERE category IS NOT NULL
    GROUP BY category
    HAVING revenue > 0
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue) + (count(*) OVER (PARTITION BY revenue) - 1) / 2 AS by_revenue,
        rank() OVER (ORDER BY margin_rate) + (count(*) OVER (PARTITION BY margin_rate) - 1) / 2 AS by_margin,
        rank() OVER (ORDER BY -return_rate) + (count(*) OVER (PARTITION BY return_rate) - 1) / 2 AS by_returns,
        (3 * by_revenue + 4 * by_margin + 3 * by_returns) / 10 AS score
    FROM figures
)
SELECT category, revenue::DOUBLE AS net_revenue, earned::DOUBLE AS margin, margin_rate, return_rate, score,
    CASE WHEN score <= cuts[1] + 1e-9 THEN 'reduce' WHEN score <= cuts[2] + 1e-9 THEN 'keep'
        ELSE 'expand' END AS grade,
    CASE WHEN by_revenue <= revenue_cuts[1] + 1e-9 THEN 'reduce'
        WHEN by_revenue <= revenue_cuts[2] + 1e-9 THEN 'keep' ELSE 'expand' END AS revenue_grade,
    grade <> revenue_grade AS grade_changed
FROM ranked, (
    SELECT quantile_cont(score, [1 / 3, 2 / 3]) AS cuts, quantile_cont(by_revenue, [1 / 3, 2 / 3]) AS revenue_cuts
    FROM ranked
)
