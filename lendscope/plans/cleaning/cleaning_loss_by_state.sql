-- uses: clean_loans
SELECT state, raw.n AS raw_count, coalesce(kept.n, 0) AS clean_count,
       (raw.n - coalesce(kept.n, 0)) / raw.n AS loss_rate,
       (coalesce(raw.dollars, 0) - coalesce(kept.dollars, 0))::DECIMAL(28, 2) AS lost_amount,
       raw.mean AS raw_avg, kept.mean AS clean_avg
FROM (SELECT state, count(*) AS n, sum(loan_amount) AS dollars, avg(loan_amount) AS mean
      FROM loans WHERE state IS NOT NULL GROUP BY state) raw
LEFT JOIN (SELECT state, count(*) AS n, sum(loan_amount) AS dollars, avg(loan_amount) AS mean
           FROM clean_loans GROUP BY state) kept USING (state)
