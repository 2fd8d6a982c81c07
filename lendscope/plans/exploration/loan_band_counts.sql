SELECT loan_range, substr(loan_range, 3) AS adj_loan_range, count(*) AS loan_count,
       (sum(count(*)) OVER (PARTITION BY substr(loan_range, 3)))::BIGINT AS adj_loan_count
FROM large_loans
GROUP BY loan_range
