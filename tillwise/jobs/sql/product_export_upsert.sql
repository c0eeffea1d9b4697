WITH sent AS (
    SELECT integers[1] AS product_id, texts[2] AS product_name,
        regexp_replace(texts[3], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS category,
        try_cast(regexp_extract(regexp_replace(texts[4], '[,원]', '', 'g'),
            '^[\t-\r\x{85}\pZ]*(-?\d+(\.\d+)?)[\t-\r\x{85}\pZ]*$', 1) AS DOUBLE) AS list_price,
        numbers[5] AS cost, 'export' AS source
    FROM delivered_fields
    WHERE feed = 'products' AND line_no > 1 AND len(texts) = 5 AND product_id IS NOT NULL AND cost IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id)
)
SELECT * FROM sent
UNION ALL
SELECT product_id, product_name, category, list_price, cost, 'master' FROM products ANTI JOIN sent USING (product_id)
