-- uses: clean_loans
SELECT dimension, (row_number() OVER ranked)::INT AS rank, value, loan_count,
       loan_count / (SELECT count(*) FROM clean_loans) AS loan_share,
       sum(loan_count) OVER ranked / (SELECT count(*) FROM clean_loans) AS running_share
FROM (SELECT dimension, value, count(*) AS loan_count
      FROM clean_loans UNPIVOT (value FOR dimension IN (business_type, lender, industry, zip))
      GROUP BY dimension, value)
WINDOW ranked AS (PARTITION BY dimension ORDER BY loan_count DESC, value)
QUALIFY rank <= 10
