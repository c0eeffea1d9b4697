WITH valued AS (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC)
        <= count(*) OVER (PARTITION BY measure) // 10 AS in_top
    FROM (SELECT 'revenue' AS measure, monetary AS value FROM buyers UNION ALL SELECT 'margin', margin FROM buyers)
)
SELECT measure, count(value) AS customers, avg(value) AS mean, quantile_cont(value::DOUBLE, 0.5) AS median,
    quantile_cont(value::DOUBLE, 0.9) AS p90, quantile_cont(value::DOUBLE, 0.99) AS p99,
    coalesce(sum(value) FILTER (in_top), 0) / nullif(sum(value), 0) AS top_tenth_share,
    mean / nullif(median, 0) - 1 AS mean_median_gap
FROM (VALUES ('revenue'), ('margin')) AS measures(measure)
LEFT JOIN valued USING (measure)
GROUP BY measure
