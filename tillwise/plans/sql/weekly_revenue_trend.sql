WITH sold AS (SELECT date_trunc('week', order_time)::DATE + 6 AS week_end, amount FROM net_lines),
calendar AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAYS))::DATE AS week_end FROM sold
),
smoothed AS (
    SELECT week_end, coalesce(sum(amount), 0)::DOUBLE AS net_revenue,
        CASE WHEN row_number() OVER (ORDER BY week_end) > 3
            THEN avg(net_revenue) OVER (ORDER BY week_end ROWS 3 PRECEDING) END AS moving_average
    FROM calendar
    LEFT JOIN sold USING (week_end)
    GROUP BY week_end
)
SELECT *, (
    SELECT arg_max(moving_average, week_end) / nullif(arg_min(moving_average, week_end), 0) - 1 FROM smoothed
) AS trend_growth
FROM smoothed
