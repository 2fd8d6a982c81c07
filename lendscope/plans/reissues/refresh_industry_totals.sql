-- A full recount for every release date.
-- uses: loan_versions
WITH in_force AS (
    SELECT * EXCLUDE (released_on, non_profit)
    FROM (SELECT *, unnest((SELECT list(DISTINCT released_on) FROM loan_reissues)) AS as_of
          FROM loan_versions)
    WHERE released_on IS NULL OR released_on <= as_of
    QUALIFY released_on IS NOT DISTINCT FROM max(released_on) OVER (PARTITION BY as_of, state)
)
SELECT as_of, industry, count(*) AS loan_count, sum(loan_amount)::DECIMAL(28, 2) AS loan_amount,
       sum(jobs_retained)::BIGINT AS jobs
FROM in_force
JOIN industry_codes USING (naics_code)
JOIN sector_codes ON sector_code = substr(naics_code, 1, 2)
JOIN group_codes ON group_code = substr(naics_code, 1, 4)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY as_of, industry
