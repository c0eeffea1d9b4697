WITH sold AS (
    SELECT gender, channel, amount FROM ledger JOIN registered USING (customer_id) WHERE gender IS NOT NULL
)
SELECT coalesce(g, 'total') AS gender, coalesce(c, 'total') AS channel, c IS NULL AS all_channels, (
    SELECT coalesce(sum(amount), 0)::DOUBLE FROM sold
    WHERE (g IS NULL OR sold.gender = g) AND (c IS NULL OR sold.channel = c)
) AS revenue
FROM (SELECT gender AS g FROM sold UNION SELECT NULL), (SELECT channel AS c FROM sold UNION SELECT NULL)
