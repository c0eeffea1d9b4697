WITH timed AS (
    SELECT hour(order_time)::INT AS hour, order_time::DATE AS day, isodow(order_time) > 5 AS weekend
    FROM net_orders
)
SELECT hour, count(*) AS orders,
    nullif(count(*) FILTER (NOT weekend), 0) / (SELECT count(DISTINCT day) FROM timed WHERE NOT weekend)
        AS weekday_average,
    nullif(count(*) FILTER (weekend), 0) / (SELECT count(DISTINCT day) FROM timed WHERE weekend)
        AS weekend_average,
    count(*) >= quantile_cont(count(*), 0.75) OVER () AS is_peak
FROM timed
GROUP BY hour
