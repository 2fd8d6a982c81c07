WITH edges AS (
    SELECT state, jobs_retained, false AS is_large, loan_amount AS low, loan_amount AS high
    FROM loans WHERE loan_amount IS NOT NULL
    UNION ALL
    SELECT state, jobs_retained, true, low, high
    FROM large_loans
    JOIN (VALUES ('a', 5000000, 10000000), ('b', 2000000, 5000000), ('c', 1000000, 2000000),
                 ('d', 350000, 1000000), ('e', 150000, 350000)) bands(letter, low, high)
      ON letter = substr(loan_range, 1, 1)
)
SELECT state, count(*) FILTER (NOT is_large) AS small_count,
       count(*) FILTER (is_large) AS large_count,
       sum(low)::DECIMAL(28, 2) AS amount_low, sum(high)::DECIMAL(28, 2) AS amount_high,
       coalesce(sum(jobs_retained), 0)::BIGINT AS jobs,
       amount_low::DOUBLE / nullif(business_count, 0) AS low_per_business,
       amount_high::DOUBLE / nullif(business_count, 0) AS high_per_business
FROM edges LEFT JOIN state_counts USING (state)
WHERE state IS NOT NULL
GROUP BY state, business_count
