-- uses: dated_loans
SELECT date_trunc('week', approved_on)::DATE AS week_start, sector, count(*) AS loan_count,
       sum(loan_amount)::DECIMAL(28, 2) AS loan_amount, sum(jobs_retained)::BIGINT AS jobs
FROM dated_loans
GROUP BY week_start, sector
