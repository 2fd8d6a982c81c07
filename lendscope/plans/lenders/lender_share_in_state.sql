-- uses: clean_loans
SELECT *,
       loan_amount::DOUBLE / nullif(sum(loan_amount) OVER (PARTITION BY state), 0) AS amount_share,
       (row_number() OVER (PARTITION BY state ORDER BY loan_amount DESC, lender))::INT AS rank
FROM (SELECT state, lender, count(*) AS loan_count, sum(loan_amount)::DECIMAL(28, 2) AS loan_amount
      FROM clean_loans GROUP BY state, lender)
