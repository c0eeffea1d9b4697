SELECT * REPLACE (spend::DOUBLE AS spend), high_risk AND high_value AS priority FROM risk_groups
