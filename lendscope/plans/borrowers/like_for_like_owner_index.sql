-- uses: clean_loans
SELECT attribute, value, count(*) AS loan_count, avg(loan_amount) AS group_avg,
       avg(expected) AS expected_avg, group_avg / nullif(expected_avg, 0) AS adjusted_index
FROM (SELECT *, avg(loan_amount) OVER (PARTITION BY state, industry) AS expected FROM clean_loans)
UNPIVOT (value FOR attribute IN (race_ethnicity, gender, veteran, non_profit))
GROUP BY attribute, value
