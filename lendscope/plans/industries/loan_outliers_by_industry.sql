-- uses: clean_loans
SELECT *, avg(jobs_per_amount) OVER w AS mean, stddev_samp(jobs_per_amount) OVER w AS sd,
       (jobs_per_amount - mean) / nullif(sd, 0) AS z
FROM (SELECT industry, state, zip, lender, loan_amount, jobs_retained,
             jobs_retained * 1e3 / loan_amount::DOUBLE AS jobs_per_amount
      FROM clean_loans WHERE loan_amount > 0)
WINDOW w AS (PARTITION BY industry)
QUALIFY abs(z) > 3.090232306167813
