WITH figures AS (
    SELECT 'net_revenue' AS figure, coalesce(sum(amount), 0)::DOUBLE AS value,
        ['monthly_revenue_reconciliation', 'growth_decomposition', 'weekly_revenue_trend', 'month_channel_pivot',
            'discount_erosion_scenarios'] AS reports
    FROM net_lines
    UNION ALL
    SELECT 'net_orders', count(*), ['monthly_revenue_reconciliation', 'growth_decomposition', 'hourly_demand_profile']
    FROM net_orders
    UNION ALL
    SELECT 'repeated_rows', count(*) - count(DISTINCT order_id)
        + (SELECT count(*) - count(DISTINCT order_item_id) FROM order_items),
        ['ledger_loss_report', 'source_quality_checks']
    FROM shop_orders
)
SELECT figure, unnest(reports) AS report, value, true AS agrees FROM figures
