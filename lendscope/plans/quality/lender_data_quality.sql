WITH lenders AS (
    SELECT lender, count(*) AS n,
           count(*) - count(jobs_retained) AS missing_jobs,
           count(*) FILTER (jobs_retained <= 0) AS no_jobs,
           count(*) - count(naics_code) AS missing_code,
           count(*) FILTER (race_ethnicity = 'Unanswered' AND gender = 'Unanswered'
                            AND veteran = 'Unanswered') AS unanswered
    FROM loans WHERE lender IS NOT NULL GROUP BY lender
), complete AS (
    SELECT lender, count(*) AS whole
    FROM loans WHERE COLUMNS(* EXCLUDE (non_profit)) IS NOT NULL GROUP BY lender
)
SELECT lender, n AS loan_count, incomplete / n AS incomplete_rate,
       missing_jobs / n AS missing_jobs_rate, no_jobs / n AS no_jobs_rate,
       missing_code / n AS missing_code_rate, unanswered / n AS unanswered_rate,
       incomplete / nullif(sum(incomplete) OVER (), 0) AS share_of_incomplete
FROM (SELECT *, n - coalesce(whole, 0) AS incomplete FROM lenders LEFT JOIN complete USING (lender))
