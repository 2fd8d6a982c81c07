-- uses: clean_loans
SELECT state, count(*) AS loan_count, avg(loan_amount) AS group_avg, avg(expected) AS expected_avg,
       expected_avg / nullif(min(overall), 0) AS mix_index,
       group_avg / nullif(expected_avg, 0) AS adjusted_index
FROM (
    SELECT state, loan_amount, avg(loan_amount) OVER (PARTITION BY industry) AS expected,
           avg(loan_amount) OVER () AS overall
    FROM clean_loans
    WHERE state IN (SELECT state FROM state_counts)
)
GROUP BY state
