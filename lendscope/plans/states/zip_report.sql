-- uses: clean_loans
SELECT state, zip,
       first(city ORDER BY city_loans DESC, city) AS city,
       first(lender ORDER BY lender_loans DESC, lender) AS top_lender,
       count(*) AS loan_count, sum(loan_amount)::DECIMAL(28, 2) AS loan_amount,
       sum(jobs_retained)::BIGINT AS jobs, count(DISTINCT lender) AS lender_count,
       avg(lender_loans) / count(*) AS lender_concentration,
       avg(loan_amount) / nullif(min(state_avg), 0) AS state_index
FROM (
    SELECT *, count(*) OVER (PARTITION BY state, zip, city) AS city_loans,
              count(*) OVER (PARTITION BY state, zip, lender) AS lender_loans,
              avg(loan_amount) OVER (PARTITION BY state) AS state_avg
    FROM clean_loans
)
GROUP BY state, zip
