-- The differences are ranked at twelve decimals, so that rounding noise does not break a tie.
-- uses: clean_loans
WITH lenders AS (
    SELECT state, lender, count(*) AS loan_count, sum(loan_amount) AS dollars,
           sum(jobs_retained) AS jobs
    FROM clean_loans GROUP BY state, lender
), ratios AS (
    SELECT state, lender, loan_count,
           dollars::DOUBLE / nullif(sum(dollars) OVER w, 0) AS amount_share,
           1000 * sum(jobs) OVER w / nullif(sum(dollars) OVER w, 0)::DOUBLE AS state_ratio,
           1000 * (sum(jobs) OVER w - jobs) / nullif(sum(dollars) OVER w - dollars, 0)::DOUBLE
               AS ratio_without
    FROM lenders
    WINDOW w AS (PARTITION BY state)
)
SELECT state, (row_number() OVER by_influence)::INT AS rank, * EXCLUDE (state)
FROM ratios
WHERE state_ratio IS NOT NULL AND ratio_without IS NOT NULL
WINDOW by_influence AS (
    PARTITION BY state ORDER BY round(abs(state_ratio - ratio_without), 12) DESC, lender
)
QUALIFY rank <= 3
