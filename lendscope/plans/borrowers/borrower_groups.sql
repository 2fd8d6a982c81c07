WITH RECURSIVE listings AS (
    SELECT state, zip, regexp_replace(trim(upper(business_name), ' '), ' +', ' ', 'g') AS borrower,
           regexp_replace(trim(upper(address), ' '), ' +', ' ', 'g') AS street
    FROM large_loans
    WHERE state IS NOT NULL AND borrower NOT IN ('', 'N/A')
), links AS (
    SELECT DISTINCT state, a.borrower, b.borrower AS neighbour
    FROM listings a JOIN listings b USING (state, zip, street)
    WHERE street NOT IN ('', 'N/A')
), reach(state, origin, borrower) AS (
    SELECT state, borrower, borrower FROM listings
    UNION
    SELECT state, origin, neighbour FROM reach JOIN links USING (state, borrower)
    WHERE origin < neighbour
)
SELECT state, borrower, group_name, count(*) OVER w AS group_size, loan_count,
       (sum(loan_count) OVER w)::BIGINT AS group_loans
FROM (SELECT state, borrower, min(origin) AS group_name FROM reach GROUP BY ALL)
JOIN (SELECT state, borrower, count(*) AS loan_count FROM listings GROUP BY ALL)
    USING (state, borrower)
WINDOW w AS (PARTITION BY state, group_name)
