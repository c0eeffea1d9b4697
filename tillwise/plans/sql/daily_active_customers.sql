SELECT event_time::DATE AS event_date, count(DISTINCT customer_id) AS active_customers
FROM web_logs
WHERE customer_id IS NOT NULL
GROUP BY ALL
