SELECT state, city, zip, cd AS district, naics_code, business_type, lender,
       loan_amount AS amount, jobs_retained AS jobs
FROM loans
WHERE state = 'QB'
  AND coalesce(business_type, '') NOT IN ('Held Estate', 'Shared Tenure', 'Paired Undertaking')
