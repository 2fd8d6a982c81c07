-- uses: loan_versions
WITH releases AS (
    SELECT state AS of_state, released_on AS day,
           lag(released_on) OVER (PARTITION BY state ORDER BY released_on) AS previous_on
    FROM (SELECT DISTINCT state, released_on FROM loan_reissues)
), newer AS (
    SELECT * EXCLUDE (released_on) FROM releases JOIN loan_versions
    ON state IS NOT DISTINCT FROM of_state AND released_on = day
), older AS (
    SELECT * EXCLUDE (released_on) FROM releases JOIN loan_versions
    ON state IS NOT DISTINCT FROM of_state AND released_on IS NOT DISTINCT FROM previous_on
)
SELECT state, day AS released_on, previous_on,
       count(*) FILTER (sign = 0) AS kept_count,
       count(*) FILTER (sign = 1) AS added_count,
       count(*) FILTER (sign = -1) AS removed_count,
       coalesce(sum(sign * loan_amount::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS amount_change
FROM (
    SELECT *, 0 AS sign FROM (FROM newer INTERSECT ALL FROM older)
    UNION ALL SELECT *, 1 FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL SELECT *, -1 FROM (FROM older EXCEPT ALL FROM newer)
)
GROUP BY state, day, previous_on
