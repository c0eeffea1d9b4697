WITH sold AS (
    SELECT order_item_id, customer_id FROM (SELECT DISTINCT * FROM order_items) JOIN timed_headers USING (order_id)
),
masters AS (
    SELECT 'raw' AS master, customer_id FROM shop_customers
    UNION ALL SELECT 'deduplicated', customer_id FROM registered
),
counted AS (
    SELECT v.master, (SELECT count(*) FROM masters m WHERE m.master = v.master) AS master_rows,
        (SELECT count(*) - count(DISTINCT customer_id) FROM masters m WHERE m.master = v.master) AS surplus_rows,
        (SELECT count(*) FROM sold) AS lines,
        (SELECT count(*) FROM sold JOIN masters m USING (customer_id) WHERE m.master = v.master) AS inner_rows,
        (SELECT count(*) FROM sold ANTI JOIN masters USING (customer_id)) AS unmatched_lines
    FROM (VALUES ('raw'), ('deduplicated')) AS v(master)
)
SELECT *, inner_rows + unmatched_lines AS left_rows, left_rows - lines AS added_rows FROM counted
