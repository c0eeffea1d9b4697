WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
        + INTERVAL 30 MINUTES AS opens
    FROM web_logs
    WHERE customer_id IS NOT NULL
),
numbered AS (
    SELECT *, sum((opens IS TRUE)::INT) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT customer_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
    bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'cart') AS carted,
    bool_or(event_type = 'purchase') AS purchased, purchased AND NOT carted AS direct_purchase
FROM numbered
GROUP BY customer_id, visit
