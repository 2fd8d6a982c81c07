-- uses: clean_loans
SELECT grouping(race_ethnicity, gender, veteran, non_profit)::INT AS rolled_up,
       race_ethnicity, gender, veteran, non_profit, count(*) AS loan_count,
       sum(loan_amount)::DECIMAL(28, 2) AS loan_amount, sum(jobs_retained)::BIGINT AS jobs,
       avg(loan_amount) / (SELECT nullif(avg(loan_amount), 0) FROM clean_loans) AS avg_index
FROM clean_loans
GROUP BY CUBE (race_ethnicity, gender, veteran, non_profit)
HAVING count(*) > 0
