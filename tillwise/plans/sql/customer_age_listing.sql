SELECT row_number() OVER (ORDER BY age_group NULLS LAST, age DESC NULLS LAST, customer_id) AS position,
    customer_id, age, age_group, gender
FROM registered
