-- uses: clean_loans
SELECT column_name, loan_count, unanswered_count,
       unanswered_count / nullif(loan_count, 0) AS unanswered_rate
FROM (SELECT count(*) AS loan_count,
             count(*) FILTER (race_ethnicity = 'Unanswered') AS race_ethnicity,
             count(*) FILTER (gender = 'Unanswered') AS gender,
             count(*) FILTER (veteran = 'Unanswered') AS veteran
      FROM clean_loans)
UNPIVOT (unanswered_count FOR column_name IN (race_ethnicity, gender, veteran))
