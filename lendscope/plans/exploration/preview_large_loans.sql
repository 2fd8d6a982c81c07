SELECT (row_number() OVER (ORDER BY loan_range, state, city, business_name, jobs_retained))::INT
           AS position,
       substr(loan_range, 3) AS band, state, city, business_name AS borrower, jobs_retained AS jobs
FROM large_loans
QUALIFY position <= 5
