WITH booked AS (
    SELECT DISTINCT customer_id, order_time::DATE AS day FROM customer_orders WHERE channel = 'web'
),
tracked AS (
    SELECT DISTINCT customer_id, event_time::DATE AS day FROM web_logs
    WHERE event_type = 'purchase' AND customer_id IS NOT NULL
)
SELECT count(*) - count(tracked.day) AS order_only, count(*) - count(booked.day) AS log_only,
    count(*) - order_only - log_only AS in_both, in_both / nullif(in_both + order_only, 0) AS match_rate,
    (SELECT count(*) FROM web_logs WHERE customer_id IS NULL) AS anonymous_log_rows
FROM booked
FULL JOIN tracked USING (customer_id, day)
