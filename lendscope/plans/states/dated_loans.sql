-- The cleaned loans with their day of approval, null where it is not valid.
-- uses: clean_loans
SELECT *, CASE WHEN regexp_full_match(date_approved, '\d\d/\d\d/(19|20)\d\d')
               THEN try_strptime(date_approved, '%m/%d/%Y')::DATE END AS approved_on
FROM clean_loans
