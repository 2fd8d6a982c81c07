-- uses: clean_loans
WITH pairings AS (
    SELECT state, unnest((SELECT list(DISTINCT sector) FROM clean_loans)) AS sector
    FROM (SELECT DISTINCT state FROM clean_loans)
), totals AS (
    SELECT state, sector, count(loan_amount) AS loan_count,
           coalesce(sum(loan_amount), 0)::DECIMAL(28, 2) AS loan_amount
    FROM pairings LEFT JOIN clean_loans USING (state, sector)
    GROUP BY state, sector
)
SELECT *,
       loan_amount::DOUBLE / nullif(sum(loan_amount) OVER (PARTITION BY state), 0) AS state_share,
       (sum(loan_amount) OVER (PARTITION BY sector))::DOUBLE
           / nullif(sum(loan_amount) OVER (), 0) AS national_share,
       state_share / nullif(national_share, 0) AS quotient
FROM totals
