-- uses: clean_loans, unify_city_spellings
SELECT state, usual_city AS city, count(*) AS loan_count,
       sum(loan_amount)::DECIMAL(28, 2) AS loan_amount, sum(jobs_retained)::BIGINT AS jobs,
       count(*) FILTER (l.city <> usual_city) AS respelled_count,
       avg(loan_amount) / nullif(min(state_avg), 0) AS state_index
FROM (SELECT *, avg(loan_amount) OVER (PARTITION BY state) AS state_avg FROM clean_loans) l
JOIN unify_city_spellings USING (state, zip, city)
GROUP BY state, usual_city
