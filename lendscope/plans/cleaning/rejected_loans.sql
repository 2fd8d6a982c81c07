-- uses: code_levels_missing
SELECT * EXCLUDE (nulls, missing_level),
       CASE WHEN nulls <> '' THEN 'incomplete'
            WHEN missing_level = 'sector' THEN 'unknown_sector'
            WHEN missing_level = 'industry_group' THEN 'unknown_group'
            ELSE 'unknown_industry' END AS reason,
       nullif(nulls, '') AS null_columns
FROM (
    SELECT *, concat_ws(',',
        if(loan_amount IS NULL, 'loan_amount', NULL),
        if(city IS NULL, 'city', NULL),
        if(state IS NULL, 'state', NULL),
        if(zip IS NULL, 'zip', NULL),
        if(naics_code IS NULL, 'naics_code', NULL),
        if(business_type IS NULL, 'business_type', NULL),
        if(race_ethnicity IS NULL, 'race_ethnicity', NULL),
        if(gender IS NULL, 'gender', NULL),
        if(veteran IS NULL, 'veteran', NULL),
        if(jobs_retained IS NULL, 'jobs_retained', NULL),
        if(date_approved IS NULL, 'date_approved', NULL),
        if(lender IS NULL, 'lender', NULL),
        if(cd IS NULL, 'cd', NULL)) AS nulls
    FROM loans
)
LEFT JOIN code_levels_missing USING (naics_code)
WHERE nulls <> '' OR missing_level IS NOT NULL
