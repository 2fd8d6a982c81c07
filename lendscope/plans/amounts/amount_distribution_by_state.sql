-- uses: clean_loans
SELECT state, count(*) AS loan_count,
       quantile_cont(amount, 0.1) AS p10, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99,
       (2 * sum(place * amount) / sum(amount) - count(*) - 1) / count(*) AS gini
FROM (SELECT state, loan_amount::DOUBLE AS amount,
             row_number() OVER (PARTITION BY state ORDER BY loan_amount) AS place
      FROM clean_loans WHERE loan_amount > 0)
GROUP BY state
