SELECT coalesce(category, 'total') AS category, grouping(category) = 1 AS is_total,
    coalesce(sum(amount) FILTER (channel = 'store'), 0)::DOUBLE AS store,
    coalesce(sum(amount) FILTER (channel = 'web'), 0)::DOUBLE AS web,
    coalesce(sum(amount) FILTER (channel = 'app'), 0)::DOUBLE AS app, coalesce(sum(amount), 0)::DOUBLE AS total,
    CASE WHEN app >= store AND app >= web THEN 'app' WHEN store >= web THEN 'store' ELSE 'web' END AS top_channel
FROM ledger
WHERE category IS NOT NULL
GROUP BY ROLLUP (category)
