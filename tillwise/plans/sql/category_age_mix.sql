SELECT category, wanted AS age_group, count(*) FILTER (registered.age_group = wanted) AS lines,
    round_even(1000 * lines / count(*), 0) / 1000 AS share
FROM ledger
JOIN registered USING (customer_id), (VALUES ('1-29'), ('30-49'), ('50-100')) AS age_groups(wanted)
WHERE category IS NOT NULL AND registered.age_group IS NOT NULL
GROUP BY category, wanted
