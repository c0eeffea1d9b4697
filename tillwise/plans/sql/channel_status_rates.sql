SELECT channel, count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'shipped') AS shipped, count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'canceled') AS canceled, count(*) FILTER (status = 'returned') AS returned,
    count(*) AS orders, canceled / count(*) AS cancel_rate, returned / count(*) AS return_rate,
    row_number() OVER (ORDER BY cancel_rate DESC, channel) = 1 AS is_worst
FROM timed_headers
WHERE status IS NOT NULL
GROUP BY channel
