SELECT line_id, file_name, integers[1] AS log_id, integers[2] AS customer_id,
    try_cast(texts[3] AS TIMESTAMP) AS event_time, texts[4] AS event_type, integers[5] AS product_id,
    integers[6] AS session_id
FROM delivered_fields
WHERE feed = 'web_logs' AND line_no > 1 AND len(texts) = 6
    AND log_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
    AND strftime(event_time, '%Y-%m-%d %H:%M:%S') = texts[3]
    AND (texts[2] IS NULL OR customer_id IS NOT NULL) AND (texts[5] IS NULL OR product_id IS NOT NULL)
