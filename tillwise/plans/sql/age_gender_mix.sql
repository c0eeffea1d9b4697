WITH cells AS (
    SELECT age_group, wanted AS gender, count(*) FILTER (registered.gender = wanted) AS customers,
        count(customer_id) AS age_group_customers
    FROM (VALUES ('1-29'), ('30-49'), ('50-100')) AS age_groups(age_group)
    LEFT JOIN registered USING (age_group), (VALUES ('F'), ('M')) AS genders(wanted)
    GROUP BY age_group, wanted
)
SELECT age_group, gender, customers,
    round_even(1000 * customers / nullif(sum(customers) OVER (PARTITION BY gender), 0), 0) / 1000
        AS share_of_gender,
    round_even(1000 * customers / nullif(sum(customers) OVER (PARTITION BY age_group), 0), 0) / 1000
        AS share_of_age_group,
    age_group_customers
FROM cells
