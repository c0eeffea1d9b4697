SELECT sent.*, CASE WHEN held.order_id IS NULL THEN 'inserted'
    WHEN sent.customer_id IS DISTINCT FROM held.customer_id OR sent.channel <> held.channel
        OR sent.order_datetime IS DISTINCT FROM nullif(held.order_datetime, '')
        OR sent.status IS DISTINCT FROM nullif(held.status, '') THEN 'updated'
    ELSE 'unchanged' END AS change
FROM latest_orders sent
LEFT JOIN timed_headers held USING (order_id)
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM shop_orders ANTI JOIN latest_orders USING (order_id)
