-- uses: dated_loans
SELECT *,
       (sum(loan_amount) OVER (PARTITION BY state ORDER BY approved_on))::DECIMAL(28, 2)
           AS running_amount,
       running_amount::DOUBLE / nullif(sum(loan_amount) OVER (PARTITION BY state), 0)
           AS running_share,
       (sum(loan_amount) OVER (ORDER BY approved_on))::DOUBLE / nullif(sum(loan_amount) OVER (), 0)
           AS national_share
FROM (
    SELECT state, approved_on, count(*) AS loan_count,
           sum(loan_amount)::DECIMAL(28, 2) AS loan_amount
    FROM dated_loans
    WHERE approved_on IS NOT NULL
    GROUP BY state, approved_on
)
