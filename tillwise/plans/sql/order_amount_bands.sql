SELECT band_no, band, count(order_id) AS orders,
    round_even(1000 * count(order_id) / nullif(sum(count(order_id)) OVER (), 0), 0) / 10 AS percent
FROM (
    VALUES (1, 'up_to_50k', 0, 50000), (2, 'up_to_100k', 50000, 100000), (3, 'up_to_200k', 100000, 200000),
        (4, 'over_200k', 200000, NULL)
) AS bands(band_no, band, above, through)
LEFT JOIN net_orders ON amount > above AND (through IS NULL OR amount <= through)
GROUP BY band_no, band
