WITH lagged AS (
    SELECT *, greatest(0, epoch(
        max(event_time) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_time
    )) AS behind
    FROM (SELECT DISTINCT * FROM web_logs)
)
SELECT event_time::DATE AS event_date, count(*) FILTER (behind <= 3600) AS on_time_events,
    count(*) FILTER (behind > 3600) AS late_events,
    count(*) FILTER (behind > 3600 AND event_type = 'purchase') AS late_purchases,
    floor(max(behind))::BIGINT AS max_lag_seconds
FROM lagged
GROUP BY ALL
