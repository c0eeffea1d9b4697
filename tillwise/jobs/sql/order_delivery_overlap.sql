WITH stored_rows AS (
    SELECT order_id, customer_id, nullif(order_datetime, ''), channel, nullif(status, '') FROM shop_orders
),
export_rows AS (SELECT * EXCLUDE (line_id) FROM delivered_orders),
parts AS (
    SELECT channel, 'stacked' AS part FROM (FROM stored_rows UNION ALL FROM export_rows)
    UNION ALL SELECT channel, 'distinct' FROM (FROM stored_rows UNION FROM export_rows)
    UNION ALL SELECT channel, 'table' FROM (FROM stored_rows EXCEPT FROM export_rows)
    UNION ALL SELECT channel, 'export' FROM (FROM export_rows EXCEPT FROM stored_rows)
    UNION ALL SELECT channel, 'both' FROM (FROM stored_rows INTERSECT FROM export_rows)
)
SELECT channel, count(*) FILTER (part = 'stacked') AS stacked_rows,
    count(*) FILTER (part = 'distinct') AS distinct_rows, count(*) FILTER (part = 'table') AS table_only,
    count(*) FILTER (part = 'export') AS export_only, count(*) FILTER (part = 'both') AS in_both
FROM parts
GROUP BY channel
