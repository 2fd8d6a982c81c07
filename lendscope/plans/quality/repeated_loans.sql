SELECT *, (loan_amount::DECIMAL(28, 2) * (copies - 1))::DECIMAL(28, 2) AS surplus_amount
FROM (SELECT *, count(*) AS copies FROM loans GROUP BY ALL)
WHERE copies > 1
