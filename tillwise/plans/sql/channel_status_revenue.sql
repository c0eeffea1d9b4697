SELECT channel, status, count(*) AS lines, round_even(sum(amount)::DOUBLE, 0) AS revenue,
    round_even(sum(amount) / count(*), 0) AS mean_line_amount
FROM ledger
WHERE status IS NOT NULL
GROUP BY channel, status
