WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY session_id ORDER BY event_time, log_id) AS n FROM web_logs
),
to_view AS (SELECT *, min(n) FILTER (event_type = 'view') OVER (PARTITION BY session_id) AS v FROM numbered),
to_cart AS (
    SELECT *, min(n) FILTER (event_type = 'cart' AND n > v) OVER (PARTITION BY session_id) AS c FROM to_view
),
steps AS (
    SELECT date_trunc('month', min(event_time))::DATE AS month, v, c,
        epoch(min(event_time) FILTER (event_type = 'purchase' AND n > c) - min(event_time) FILTER (n = v)) AS took
    FROM to_cart
    GROUP BY session_id, v, c
)
SELECT month, count(*) AS sessions, count(v) AS viewed, count(c) AS carted, count(took) AS purchased,
    median(took) AS median_seconds
FROM steps
GROUP BY month
