-- uses: clean_loans
SELECT non_profit, count(*) AS loan_count, sum(loan_amount)::DOUBLE / 1e6 AS loan_amount_m,
       sum(jobs_retained) / 1e3 AS jobs_k,
       count(*) / sum(count(*)) OVER () AS loan_share,
       sum(loan_amount)::DOUBLE / nullif(sum(sum(loan_amount)) OVER (), 0) AS amount_share
FROM clean_loans
GROUP BY non_profit
