SELECT row_number() OVER (ORDER BY spend DESC, customer_id) AS position, customer_id, recency, frequency,
    spend::DOUBLE AS spend, (recency <= 22.5)::INT + (recency <= 45)::INT AS recency_points,
    6 - risk_score - recency_points - 2 * visited::INT AS frequency_points, 2 * visited::INT AS visit_points,
    risk_score
FROM risk_groups
WHERE high_risk AND high_value
