SELECT segment, count(*) AS customers, coalesce(sum(monetary), 0)::DOUBLE AS revenue,
    revenue / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_share
FROM segmented
GROUP BY segment
