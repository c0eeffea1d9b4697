SELECT event_time::DATE AS event_date, count(*) AS events, count(*) - count(customer_id) AS anonymous_events,
    min(log_id) AS first_log_id, max(log_id) AS last_log_id
FROM (SELECT DISTINCT * FROM web_logs)
GROUP BY ALL
