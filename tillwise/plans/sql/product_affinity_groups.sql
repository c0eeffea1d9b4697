WITH RECURSIVE sold AS (SELECT product_id, count(*) AS n FROM holdings GROUP BY product_id),
edges AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_pairs
    JOIN sold a ON a.product_id = product_a
    JOIN sold b ON b.product_id = product_b
    WHERE pair_orders >= 3 AND pair_orders * 25 >= a.n + b.n - pair_orders
),
reachable AS (
    SELECT product_id, product_id AS origin FROM sold
    UNION
    SELECT partner, origin FROM reachable JOIN edges USING (product_id)
)
SELECT product_id, (SELECT count(*) FROM edges WHERE edges.product_id = reachable.product_id) AS links,
    min(origin) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY product_id
