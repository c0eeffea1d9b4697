SELECT monday::DATE AS window_start, window_start + 27 AS window_end, count(*) AS lines,
    sum(amount)::DOUBLE AS net_revenue, net_revenue / 4 AS weekly_average
FROM range(DATE '2023-11-06', DATE '2024-08-01', INTERVAL 7 DAYS) AS mondays(monday)
JOIN net_lines ON order_time >= monday AND order_time < monday + INTERVAL 28 DAYS
GROUP BY monday
