-- uses: code_levels_missing
SELECT naics_code, missing_level, count(*) AS loan_count,
       coalesce(sum(loan_amount), 0)::DECIMAL(28, 2) AS loan_amount,
       count(DISTINCT lender) AS lender_count
FROM loans JOIN code_levels_missing USING (naics_code)
WHERE missing_level IS NOT NULL
GROUP BY naics_code, missing_level
