SELECT measure, count(days) AS observations, avg(days) AS mean, stddev_samp(days) AS stddev,
    min(days) AS minimum, quantile_cont(days, 0.25) AS p25, quantile_cont(days, 0.5) AS median,
    quantile_cont(days, 0.75) AS p75, quantile_cont(days, 0.9) AS p90, max(days) AS maximum
FROM (VALUES ('gap_days'), ('recency_days')) AS measures(measure)
LEFT JOIN (
    SELECT 'gap_days' AS measure, days FROM header_gaps
    UNION ALL
    SELECT 'recency_days', (DATE '2024-07-01' - max(order_time)::DATE)::INT
    FROM customer_headers
    GROUP BY customer_id
) USING (measure)
GROUP BY measure
