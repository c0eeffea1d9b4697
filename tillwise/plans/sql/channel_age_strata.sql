SELECT channel, age_band, count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY channel) AS order_share,
    avg(amount) AS aov
FROM net_orders
JOIN registered USING (customer_id)
WHERE channel IN ('app', 'web') AND age_band IS NOT NULL
GROUP BY channel, age_band
