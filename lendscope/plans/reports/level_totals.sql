-- Totals by each of the four columns that have business counts.
-- uses: clean_loans
SELECT level, name, count(*) AS loan_count, sum(loan_amount) AS dollars, sum(jobs_retained) AS jobs
FROM clean_loans UNPIVOT (name FOR level IN (state, sector, industry_group, industry))
GROUP BY level, name
