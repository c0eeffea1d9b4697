WITH both_sides AS (
    SELECT product_id, coalesce(score, 0) AS score, coalesce(sold, 0)::DOUBLE AS net_revenue
    FROM interest
    FULL JOIN (SELECT product_id, sum(amount) AS sold FROM net_lines WHERE channel = 'web' GROUP BY ALL)
        USING (product_id)
)
SELECT *, score / nullif(sum(score) OVER (), 0) AS interest_share,
    net_revenue / nullif(sum(net_revenue) OVER (), 0) AS revenue_share,
    revenue_share / nullif(interest_share, 0) AS revenue_per_interest,
    rank() OVER (ORDER BY score DESC) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS interest_rank,
    rank() OVER (ORDER BY net_revenue DESC) + (count(*) OVER (PARTITION BY net_revenue) - 1) / 2 AS revenue_rank
FROM both_sides
