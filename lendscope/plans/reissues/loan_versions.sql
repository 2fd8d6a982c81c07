-- The first delivery, with a null release date, and all reissued files.
SELECT *, NULL::DATE AS released_on FROM loans
UNION ALL BY NAME
SELECT * FROM loan_reissues
