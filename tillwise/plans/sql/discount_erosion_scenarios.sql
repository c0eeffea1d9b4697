WITH scenarios(scenario, kept, applied) AS (
    VALUES ('actual', 1, 1), ('no_discount', 1, 0), ('keep_100', 1, 1), ('keep_80', 0.8, 1), ('keep_50', 0.5, 1)
),
replayed AS (
    SELECT scenario, discount, quantity * CASE WHEN discount > 0 THEN kept ELSE 1 END AS units,
        units * unit_price::DECIMAL(20, 2) * (1 - (discount * applied)::DECIMAL(6, 2)) AS sold,
        coalesce(sold - units * cost::DECIMAL(20, 2), 0) AS earned
    FROM scenarios
    LEFT JOIN net_lines ON true
),
totals AS (
    SELECT scenario, coalesce(sum(sold), 0) AS sold, sum(earned) AS earned,
        sum(earned) FILTER (discount > 0) AS earned_on_offer
    FROM replayed
    GROUP BY scenario
)
SELECT t.scenario, t.sold::DOUBLE AS revenue, t.earned::DOUBLE AS margin,
    (undiscounted.sold - actual.sold)::DOUBLE AS forgone_revenue,
    actual.earned_on_offer / nullif(undiscounted.earned_on_offer, 0) AS breakeven_ratio
FROM totals t, totals actual, totals undiscounted
WHERE actual.scenario = 'actual' AND undiscounted.scenario = 'no_discount'
