-- uses: state_file_lines
SELECT try_cast(fields[1] AS DECIMAL(18, 2)) AS loan_amount, fields[2] AS city,
       fields[3] AS state, fields[4] AS zip, fields[5] AS naics_code, fields[6] AS business_type,
       fields[7] AS race_ethnicity, fields[8] AS gender, fields[9] AS veteran,
       fields[10] AS non_profit, try_cast(fields[11] AS INT) AS jobs_retained,
       fields[12] AS date_approved, fields[13] AS lender, fields[14] AS cd
FROM state_file_lines
WHERE kind = 'good'
