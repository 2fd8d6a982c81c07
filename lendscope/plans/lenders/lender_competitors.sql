-- uses: clean_loans
WITH cells AS (
    SELECT state, zip, lender, count(*) AS loans, sum(count(*)) OVER (PARTITION BY lender) AS total
    FROM clean_loans
    GROUP BY state, zip, lender
), pairs AS (
    SELECT a.lender, b.lender AS competitor, count(*) AS shared_markets,
           sum(least(a.loans, b.loans))::BIGINT AS shared_loans,
           shared_loans / (max(a.total) + max(b.total) - shared_loans) AS overlap
    FROM cells a JOIN cells b USING (state, zip)
    WHERE a.lender <> b.lender
    GROUP BY a.lender, b.lender
)
SELECT lender, (row_number() OVER closest)::INT AS rank, * EXCLUDE (lender)
FROM pairs
WINDOW closest AS (PARTITION BY lender ORDER BY overlap DESC, competitor)
QUALIFY rank <= 5
