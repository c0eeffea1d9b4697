WITH anchors AS (
    SELECT customer_id, CASE status WHEN 'returned' THEN 'returned' ELSE 'control' END AS study_group,
        order_time AS anchor
    FROM ledger_orders
    WHERE customer_id IS NOT NULL AND order_time < '2024-05-01' AND status IN ('returned', 'delivered')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY CASE status WHEN 'returned' THEN order_time END NULLS LAST, md5(order_id || '-42')
    ) = 1
),
followed AS (
    SELECT customer_id, study_group, count(*) FILTER (order_time < anchor) AS earlier,
        bool_or(floor(epoch(order_time - anchor) / 86400) BETWEEN 1 AND 60) AS repurchased
    FROM anchors
    JOIN ledger_orders USING (customer_id)
    GROUP BY ALL
),
stratified AS (
    SELECT *, greatest(1, ceil(3 * (row_number() OVER (ORDER BY earlier, customer_id) - 1)
        / nullif(count(*) OVER () - 1, 0)))::INT AS stratum
    FROM followed
    UNION ALL SELECT *, 0 FROM followed
)
SELECT study_group, stratum, count(*) AS customers, count(*) FILTER (repurchased) AS repurchasers,
    repurchasers / customers AS repurchase_rate
FROM stratified
GROUP BY study_group, stratum
