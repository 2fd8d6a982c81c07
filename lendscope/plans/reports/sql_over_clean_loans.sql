-- uses: clean_loans
SELECT state, cd, count(*) AS loan_count, sum(loan_amount)::DOUBLE / 1e6 AS loan_amount_m,
       sum(jobs_retained) / 1e3 AS jobs_k
FROM clean_loans
GROUP BY state, cd
