SELECT high_risk, high_value, count(customer_id) AS customers, coalesce(sum(spend), 0)::DOUBLE AS spend,
    CASE WHEN high_risk AND high_value THEN 2 * coalesce(sum(spend), 0)::DOUBLE END AS annual_loss
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) AS cells(high_risk, high_value)
LEFT JOIN risk_groups USING (high_risk, high_value)
GROUP BY high_risk, high_value
