-- uses: clean_loans
SELECT decile::INT AS decile, min(amount) AS min_amount, max(amount) AS max_amount,
       count(*) AS loan_count, sum(amount)::DECIMAL(28, 2) AS loan_amount,
       sum(jobs_retained)::BIGINT AS jobs,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0) AS amount_share,
       1000 * sum(jobs_retained) / nullif(sum(amount)::DOUBLE, 0) AS jobs_per_amount
FROM (SELECT loan_amount AS amount, jobs_retained,
             1 + 10 * (rank() OVER (ORDER BY loan_amount) - 1) // count(*) OVER () AS decile
      FROM clean_loans)
GROUP BY decile
