SELECT product_id, count(*) AS lines, regr_intercept(quantity, discount) AS intercept,
    regr_slope(quantity, discount) AS slope,
    CASE WHEN count(DISTINCT quantity) > 1 THEN corr(quantity, discount) ** 2 END AS r_squared
FROM net_lines
GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT discount) > 1
