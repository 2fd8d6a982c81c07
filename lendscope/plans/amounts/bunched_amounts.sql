-- uses: clean_loans
SELECT amount, loan_count,
       (sum(loan_count) OVER (PARTITION BY amount - amount % 10000, peers) - loan_count)
           / (peers - 1) AS expected_count,
       loan_count - expected_count AS excess_count
FROM (
    SELECT loan_amount AS amount, count(*) AS loan_count,
           CASE WHEN amount::VARCHAR LIKE '%000.00' THEN 10
                WHEN amount::VARCHAR LIKE '%00.00' THEN 90
                WHEN amount::VARCHAR LIKE '%.00' THEN 9900
                ELSE 990000 END AS peers
    FROM clean_loans WHERE loan_amount > 0 GROUP BY loan_amount
)
QUALIFY loan_count >= 3 * expected_count AND excess_count >= 10 * sqrt(expected_count + 1)
