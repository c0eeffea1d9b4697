WITH RECURSIVE sizes AS (SELECT count(*) AS n, greatest(5, ceil(count(*) / 1000)) AS needed FROM net_orders),
shares AS (SELECT holdings.*, count(*) OVER (PARTITION BY product_id) / n AS share FROM holdings, sizes),
held AS (
    SELECT order_id, [product_id] AS ids, share AS by_chance FROM shares
    UNION ALL
    SELECT held.order_id, list_append(ids, product_id), by_chance * share
    FROM held
    JOIN shares ON shares.order_id = held.order_id AND product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (SELECT needed FROM sizes)
)
SELECT array_to_string(ids, ',') AS bundle, len(ids)::INT AS size, count(*) AS orders, count(*) / n AS support,
    support / min(by_chance) AS lift
FROM held, sizes
WHERE len(ids) > 1
GROUP BY ids, n
