SELECT month, coalesce(sum(amount) FILTER (channel = 'store'), 0)::DOUBLE AS store,
    coalesce(sum(amount) FILTER (channel = 'web'), 0)::DOUBLE AS web,
    coalesce(sum(amount) FILTER (channel = 'app'), 0)::DOUBLE AS app,
    coalesce(sum(amount) FILTER (channel NOT IN ('store', 'web', 'app')), 0)::DOUBLE AS other
FROM net_lines
GROUP BY month
