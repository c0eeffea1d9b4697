-- Every weekday has 26 equally spaced days, so the common trend is the mean of the weekdays' own trends.
WITH sold AS (
    SELECT category, order_time::DATE - DATE '2024-01-01' AS t, sum(amount)::DOUBLE AS amount
    FROM net_lines
    WHERE category IS NOT NULL
    GROUP BY ALL
),
fits AS (
    SELECT category, t % 7 AS weekday, avg(t) AS mean_t, avg(coalesce(amount, 0)) AS mean_amount,
        avg(regr_slope(coalesce(amount, 0), t)) OVER (PARTITION BY category) AS daily_trend
    FROM (FROM (SELECT DISTINCT category FROM sold), range(182) AS history(t))
    LEFT JOIN sold USING (category, t)
    GROUP BY category, weekday
)
SELECT category, DATE '2024-01-01' + t::INT AS forecast_date,
    mean_amount + daily_trend * (t - mean_t) AS forecast, daily_trend
FROM fits
JOIN range(182, 213) AS july(t) ON t % 7 = weekday
