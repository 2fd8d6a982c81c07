-- uses: line_fields
SELECT fields[1] AS loan_range, fields[2] AS business_name, fields[3] AS address,
       fields[4] AS city, fields[5] AS state, fields[6] AS zip, fields[7] AS naics_code,
       fields[8] AS business_type, fields[9] AS race_ethnicity, fields[10] AS gender,
       fields[11] AS veteran, fields[12] AS non_profit,
       try_cast(fields[13] AS INT) AS jobs_retained, fields[14] AS date_approved,
       fields[15] AS lender, fields[16] AS cd, substr(fields[1], 3) AS adj_loan_range
FROM line_fields
WHERE source = 'loans' AND starts_with(file_name, 'large/')
  AND NOT starts_with(content, 'LoanRange,') AND len(fields) = 16
  AND regexp_full_match(coalesce(fields[13], '0'), '-?\d+')
  AND try_cast(coalesce(fields[13], '0') AS INT) IS NOT NULL
