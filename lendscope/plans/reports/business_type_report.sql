-- uses: clean_loans
SELECT business_type, (row_number() OVER (ORDER BY loan_count, business_type))::INT AS position,
       loan_count, loan_amount_m, jobs_k, loan_share,
       format('{:,}', loan_count) AS loans_text,
       format('${:,.2f}', loan_amount_m) AS amount_text,
       format('{:,.2f}k', jobs_k) AS jobs_text,
       format('{:,.2f}%', loan_share * 100) AS share_text
FROM (
    SELECT business_type, count(*) AS loan_count,
           sum(loan_amount)::DOUBLE / 1e6 AS loan_amount_m, sum(jobs_retained) / 1e3 AS jobs_k,
           count(*) / sum(count(*)) OVER () AS loan_share
    FROM clean_loans
    GROUP BY business_type
    ORDER BY loan_count DESC, business_type
    LIMIT 10
)
