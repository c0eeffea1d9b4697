WITH sold AS (SELECT order_time::DATE AS day, sum(amount) AS amount FROM net_lines GROUP BY ALL),
history AS (
    SELECT day, coalesce(amount, 0) AS revenue
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sold)
    LEFT JOIN sold USING (day)
),
windows AS (SELECT range::INT AS window_months FROM range(1, 7)),
predicted AS (
    SELECT window_months, month(range) AS target, (
            SELECT avg(revenue) FROM history
            WHERE isodow(day) = isodow(range) AND month(range) - month(day) BETWEEN 1 AND window_months
        ) AS mean
    FROM windows, range(DATE '2024-06-01', DATE '2024-08-01', INTERVAL 1 DAY)
),
estimates AS (
    SELECT window_months, target, CASE WHEN count(mean) = count(*) THEN sum(mean) END AS estimate
    FROM predicted
    GROUP BY ALL
)
SELECT window_months, (SELECT count(*) FROM history WHERE 7 - month(day) <= window_months)::INT AS training_days,
    max(estimate) FILTER (target = 7) AS forecast, max(estimate) FILTER (target = 6) AS backtest, actual_june,
    abs(backtest - actual_june) / nullif(actual_june, 0) AS backtest_error
FROM estimates, (SELECT coalesce(sum(amount), 0)::DOUBLE AS actual_june FROM sold WHERE month(day) = 6)
GROUP BY window_months, actual_june
