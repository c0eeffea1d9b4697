-- The cleaned views of the raw tables that the reports' SQL definitions share.
WITH timed_headers AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(order_datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(order_datetime AS TIMESTAMP) END AS order_time,
        coalesce(status NOT IN ('canceled', 'returned'), true) AS is_net
    FROM shop_orders
),
headers AS (
    SELECT *, date_trunc('month', order_time)::DATE AS month
    FROM timed_headers
    WHERE order_time >= '2024-01-01' AND order_time < '2024-07-01'
),
customer_headers AS (SELECT * FROM headers WHERE is_net AND customer_id IS NOT NULL),
products AS (
    SELECT DISTINCT product_id, product_name, price, cost,
        regexp_replace(category, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS category,
        try_cast(regexp_extract(regexp_replace(price, '[,원]', '', 'g'),
            '^[\t-\r\x{85}\pZ]*(-?\d+(\.\d+)?)[\t-\r\x{85}\pZ]*$', 1) AS DOUBLE) AS list_price,
        CASE WHEN price IS NULL THEN 'missing' WHEN list_price IS NULL THEN 'format'
            WHEN list_price = 0 THEN 'zero' WHEN list_price < 0 THEN 'negative' ELSE 'normal' END AS anomaly
    FROM shop_products
),
registered AS (
    SELECT DISTINCT customer_id, city,
        CASE WHEN gender IN ('F', '여') THEN 'F' WHEN gender IN ('M', '남') THEN 'M' END AS gender,
        CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d')
            THEN (2024 - year(try_cast(birth_date AS DATE)))::INT END AS age,
        CASE WHEN age BETWEEN 1 AND 29 THEN '1-29' WHEN age BETWEEN 30 AND 49 THEN '30-49'
            WHEN age BETWEEN 50 AND 100 THEN '50-100' END AS age_group,
        CASE WHEN age BETWEEN 1 AND 19 THEN '1-19' WHEN age BETWEEN 60 AND 200 THEN '60-200'
            WHEN age BETWEEN 20 AND 59 THEN concat(age // 10, '0-', age // 10, '9') END AS age_band
    FROM shop_customers
),
ledger AS (
    SELECT *,
        quantity * unit_price::DECIMAL(24, 2) * (1 - discount::DECIMAL(6, 2)) AS amount,
        coalesce(amount - quantity * cost::DECIMAL(24, 2), 0) AS margin
    FROM (SELECT DISTINCT * FROM order_items WHERE unit_price IS NOT NULL)
    JOIN headers USING (order_id)
    LEFT JOIN products USING (product_id)
),
net_lines AS (SELECT * FROM ledger WHERE is_net),
ledger_orders AS (
    SELECT order_id, customer_id, order_time, month, channel, status, is_net,
        sum(amount) AS amount, sum(margin) AS margin, bool_or(discount > 0) AS discounted
    FROM ledger
    GROUP BY ALL
),
net_orders AS (SELECT * FROM ledger_orders WHERE is_net),
customer_orders AS (
    SELECT *, min(order_time) OVER (PARTITION BY customer_id) AS first_time,
        date_trunc('month', first_time)::DATE AS cohort,
        floor(epoch(order_time - first_time) / 86400)::INT AS days_since
    FROM net_orders
    WHERE customer_id IS NOT NULL
),
buyers AS (
    SELECT customer_id, cohort, floor(epoch(TIMESTAMP '2024-07-01' - max(order_time)) / 86400)::INT AS recency,
        count(*) AS frequency, sum(amount) AS monetary, sum(margin) AS margin
    FROM customer_orders
    GROUP BY ALL
),
members AS (SELECT * FROM buyers SEMI JOIN registered USING (customer_id)),
segmented AS (
    SELECT customer_id, recency, frequency, monetary, r, f, m,
        CASE WHEN r IS NULL THEN 'no_purchase' WHEN least(r, f, m) >= 4 THEN 'champion'
            WHEN f >= 4 AND m >= 3 THEN 'loyal' WHEN r >= 4 AND f <= 2 THEN 'potential'
            WHEN r <= 2 AND f >= 3 THEN 'at_risk' WHEN r <= 2 THEN 'dormant' ELSE 'normal' END AS segment
    FROM registered
    LEFT JOIN (
        SELECT *, nullif(count(*) OVER () - 1, 0) AS steps,
            6 - greatest(1, ceil(5 * (row_number() OVER (ORDER BY recency, customer_id) - 1) / steps))::INT AS r,
            greatest(1, ceil(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / steps))::INT AS f,
            1 + len([edge FOR edge IN edges IF round(edge, 6) < round(monetary::DOUBLE, 6)])::INT AS m
        FROM members, (SELECT quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS edges FROM members)
    ) USING (customer_id)
),
scorecard AS (
    SELECT customer_id, recency, frequency, monetary AS spend,
        EXISTS (FROM web_logs w WHERE w.customer_id = b.customer_id AND event_time >= '2024-06-01') AS visited
    FROM buyers b
),
risk_groups AS (
    SELECT scorecard.*,
        6 - CASE WHEN recency <= 22.5 THEN 2 WHEN recency <= 45 THEN 1 ELSE 0 END
          - CASE WHEN frequency >= round(p66, 6) THEN 2 WHEN frequency >= round(p33, 6) THEN 1 ELSE 0 END
          - 2 * visited::INT AS risk_score,
        risk_score >= 4 AS high_risk, spend::DOUBLE >= middle AS high_value
    FROM scorecard, (
        SELECT quantile_cont(frequency, 0.33) AS p33, quantile_cont(frequency, 0.66) AS p66,
            median(spend::DOUBLE) AS middle
        FROM scorecard
    )
),
header_gaps AS (
    SELECT floor(epoch(order_time - lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time))
        / 86400)::INT AS days
    FROM customer_headers
    QUALIFY days IS NOT NULL
),
holdings AS (SELECT DISTINCT order_id, product_id FROM net_lines),
product_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM holdings a
    JOIN holdings b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
),
interest AS (
    SELECT product_id, count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'cart') AS carts, count(*) FILTER (event_type = 'purchase') AS purchases,
        sum(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END
            * CASE month(event_time) WHEN 6 THEN 1.5 ELSE 1 END)::DOUBLE AS score
    FROM web_logs
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
-- Every delivered line's fields as text, and read as integers and as numbers where they are such.
delivered_fields AS (
    SELECT *,
        [try_cast(regexp_extract(t, '^(-?\d+)(\.0)?$', 1) AS BIGINT) FOR t IN texts] AS integers,
        [try_cast(regexp_extract(t, '^-?\d+(\.\d+)?$') AS DOUBLE) FOR t IN texts] AS numbers
    FROM (
        SELECT *, [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
        FROM export_lines
    )
),
delivered_orders AS (
    SELECT line_id, integers[1] AS order_id, integers[2] AS customer_id, texts[3] AS order_datetime,
        texts[4] AS channel, texts[5] AS status
    FROM delivered_fields
    WHERE feed = 'orders' AND line_no > 1 AND len(texts) = 5 AND order_id IS NOT NULL AND channel IS NOT NULL
        AND (texts[2] IS NULL OR customer_id IS NOT NULL)
),
latest_orders AS (
    SELECT * EXCLUDE (line_id) FROM delivered_orders QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
),
latest_items AS (
    SELECT integers[1] AS order_item_id, integers[2] AS order_id, integers[3] AS product_id,
        try_cast(integers[4] AS INT) AS quantity, numbers[5] AS unit_price, numbers[6] AS discount
    FROM delivered_fields
    WHERE feed = 'order_items' AND line_no > 1 AND len(texts) = 6 AND list_count(integers[1:3]) = 3
        AND quantity IS NOT NULL AND discount IS NOT NULL AND (texts[5] IS NULL OR unit_price IS NOT NULL)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY order_item_id)
)
