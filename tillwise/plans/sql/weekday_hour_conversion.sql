WITH starts AS (
    SELECT isodow(min(event_time)) - 1 AS weekday, hour(min(event_time)) AS hour,
        bool_or(event_type = 'purchase')::INT AS converted
    FROM web_logs
    GROUP BY session_id
),
by_cell AS (SELECT weekday, hour, count(*) AS n, avg(converted) AS rate FROM starts GROUP BY ALL),
by_hour AS (SELECT hour, count(*) AS n, avg(converted) AS rate FROM starts GROUP BY ALL)
SELECT weekday::INT AS weekday, hour::INT AS hour, coalesce(c.n, 0) AS sessions,
    CASE WHEN c.n >= 30 THEN c.rate END AS conversion_rate, coalesce(h.n, 0) AS hour_sessions,
    h.rate AS hour_conversion_rate,
    hour IN (SELECT hour FROM by_hour ORDER BY n DESC, hour LIMIT 1) AS is_top_traffic_hour,
    hour IN (SELECT hour FROM by_hour ORDER BY rate DESC, hour LIMIT 1) AS is_top_conversion_hour
FROM (SELECT range // 24 AS weekday, range % 24 AS hour FROM range(168))
LEFT JOIN by_cell c USING (weekday, hour)
LEFT JOIN by_hour h USING (hour)
