WITH bands AS (
    SELECT CASE WHEN discount = 0 THEN 1 WHEN discount <= 0.1 THEN 2 WHEN discount <= 0.2 THEN 3 ELSE 4 END
            AS band_no,
        sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS net_revenue, sum(margin)::DOUBLE AS margin,
        avg(unit_price * (1 - discount)) AS mean_sale_price, sum(margin) / nullif(sum(amount), 0) AS margin_rate
    FROM net_lines
    WHERE discount BETWEEN 0 AND 1
    GROUP BY band_no
)
SELECT ['none', 'low', 'mid', 'high'][band_no] AS band, * EXCLUDE (band_no),
    margin_rate IS NOT NULL AND row_number() OVER (ORDER BY round(margin_rate, 13), band_no) = 1 AS is_worst
FROM bands
