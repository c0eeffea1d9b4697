WITH items AS (SELECT DISTINCT *, order_id IN (SELECT order_id FROM headers) AS kept FROM order_items)
SELECT 1 AS step_no, 'order_repeats' AS step, count(*) AS rows_before,
    count(*) - (SELECT count(*) FROM timed_headers) AS rows_lost
FROM shop_orders
UNION ALL SELECT 2, 'item_repeats', count(*), count(*) - (SELECT count(*) FROM items) FROM order_items
UNION ALL SELECT 3, 'bad_datetime', count(*), count(*) - count(order_time) FROM timed_headers
UNION ALL SELECT 4, 'outside_period', count(*), count(*) - (SELECT count(*) FROM headers) FROM timed_headers
UNION ALL SELECT 5, 'no_kept_order', count(*), count(*) FILTER (NOT kept) FROM items
UNION ALL SELECT 6, 'null_unit_price', count(*), count(*) - count(unit_price) FROM items WHERE kept
