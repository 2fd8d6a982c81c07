SELECT state, released_on, count(*) AS loan_count,
       coalesce(sum(loan_amount), 0)::DECIMAL(28, 2) AS loan_amount,
       coalesce(sum(jobs_retained), 0)::BIGINT AS jobs,
       (sum(count(*)) OVER (PARTITION BY state) - count(*))::BIGINT AS superseded_count
FROM loan_reissues
WHERE state IS NOT NULL
GROUP BY state, released_on
QUALIFY released_on = max(released_on) OVER (PARTITION BY state)
