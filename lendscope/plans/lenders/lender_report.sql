-- uses: clean_loans
SELECT lender, count(*) AS loan_count, sum(loan_amount)::DECIMAL(28, 2) AS loan_amount,
       sum(jobs_retained)::BIGINT AS jobs,
       count(DISTINCT state) AS state_count, count(DISTINCT zip) AS zip_count,
       first(state ORDER BY state_loans DESC, state) AS main_state,
       sum(loan_amount)::DOUBLE / (SELECT nullif(sum(loan_amount), 0) FROM clean_loans)
           AS amount_share,
       1000 * sum(jobs_retained) / nullif(sum(loan_amount)::DOUBLE, 0) AS jobs_per_amount,
       avg(loan_amount) / (SELECT nullif(avg(loan_amount), 0) FROM clean_loans) AS avg_index
FROM (SELECT *, count(*) OVER (PARTITION BY lender, state) AS state_loans FROM clean_loans)
GROUP BY lender
