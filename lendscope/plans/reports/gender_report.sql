-- uses: clean_loans
SELECT gender, count(*) AS loan_count, sum(loan_amount)::DECIMAL(28, 2) AS loan_amount,
       sum(jobs_retained)::BIGINT AS jobs
FROM clean_loans
GROUP BY gender
