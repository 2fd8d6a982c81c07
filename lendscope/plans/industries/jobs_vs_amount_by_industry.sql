-- uses: clean_loans
SELECT industry, count(*) AS loan_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       correlation * correlation AS r_squared
FROM (SELECT industry, loan_amount::DOUBLE / 1000 AS x, jobs_retained AS y FROM clean_loans)
GROUP BY industry
