SELECT * EXCLUDE (later, earlier), coalesce(customer_id, later, earlier) AS resolved_customer_id,
    CASE WHEN customer_id IS NOT NULL THEN 'own' WHEN later IS NOT NULL THEN 'next'
        WHEN earlier IS NOT NULL THEN 'previous' ELSE 'anonymous' END AS resolution
FROM (
    SELECT *, lead(customer_id IGNORE NULLS) OVER visit AS later, lag(customer_id IGNORE NULLS) OVER visit AS earlier
    FROM (SELECT DISTINCT * FROM web_logs)
    WINDOW visit AS (PARTITION BY session_id ORDER BY event_time, log_id)
)
