-- uses: state_report
SELECT relation, count(x) AS state_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       correlation * correlation AS r_squared
FROM (VALUES ('loans_on_businesses'), ('amount_on_businesses'), ('jobs_on_amount')) r(relation)
LEFT JOIN (
    SELECT 'jobs_on_amount' AS relation, loan_amount_m AS x, jobs_k AS y FROM state_report
    UNION ALL SELECT 'loans_on_businesses', business_count, loan_count FROM state_report
    UNION ALL SELECT 'amount_on_businesses', business_count, loan_amount_m FROM state_report
) USING (relation)
GROUP BY relation
