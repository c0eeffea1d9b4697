WITH sold AS (SELECT order_time::DATE AS day, sum(amount) AS amount FROM net_lines GROUP BY ALL),
history AS (
    SELECT target, day, coalesce(amount, 0) AS revenue
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sold)
    LEFT JOIN sold USING (day)
    JOIN (VALUES (DATE '2024-06-01'), (DATE '2024-07-01')) AS targets(target) ON day < target
),
recent AS (
    SELECT target, list(revenue::DOUBLE ORDER BY month DESC) AS m
    FROM (SELECT target, month(day) AS month, sum(revenue) AS revenue FROM history GROUP BY ALL)
    GROUP BY target
),
estimates AS (
    SELECT 'growth' AS method, target, CASE WHEN (m[2] = 0 AND m[1] != 0) OR (m[3] = 0 AND m[2] != 0) THEN NULL
        ELSE m[1] * list_avg([m[1] / nullif(m[2], 0), m[2] / nullif(m[3], 0)]) END AS estimate
    FROM recent
    UNION ALL
    SELECT 'weekday', target, CASE WHEN count(mean) = count(*) THEN sum(mean) END
    FROM (
        SELECT date_trunc('month', range)::DATE AS target, isodow(range) AS weekday
        FROM range(DATE '2024-06-01', DATE '2024-08-01', INTERVAL 1 DAY)
    )
    LEFT JOIN (SELECT target, isodow(day) AS weekday, avg(revenue) AS mean FROM history GROUP BY ALL)
        USING (target, weekday)
    GROUP BY target
),
tested AS (
    SELECT method, max(estimate) FILTER (month(target) = 7) AS forecast,
        max(estimate) FILTER (month(target) = 6) AS backtest, actual_june,
        abs(backtest - actual_june) / nullif(actual_june, 0) AS backtest_error
    FROM (VALUES ('growth'), ('weekday')) AS methods(method)
    LEFT JOIN estimates USING (method),
        (SELECT coalesce(sum(amount), 0)::DOUBLE AS actual_june FROM sold WHERE month(day) = 6)
    GROUP BY method, actual_june
)
SELECT t.*, (t.method = 'growth') = coalesce(g.backtest_error < w.backtest_error, false) AS chosen,
    CASE WHEN g.forecast + w.forecast IS NOT NULL THEN 0.9 * least(g.forecast, w.forecast) END AS range_low,
    CASE WHEN g.forecast + w.forecast IS NOT NULL THEN 1.1 * greatest(g.forecast, w.forecast) END AS range_high
FROM tested t, tested g, tested w
WHERE g.method = 'growth' AND w.method = 'weekday'
