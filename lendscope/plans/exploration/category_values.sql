SELECT column_name, value, count(*) FILTER (is_small) AS small_count,
       count(*) FILTER (NOT is_small) AS large_count
FROM (SELECT true AS is_small, * FROM loans
      UNION ALL BY NAME
      SELECT false AS is_small, * FROM large_loans)
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (state, business_type, race_ethnicity, gender, veteran, non_profit)
)
GROUP BY column_name, value
