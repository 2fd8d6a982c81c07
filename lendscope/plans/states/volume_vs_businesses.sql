-- uses: state_report
SELECT *,
       CASE WHEN min(businesses_m) OVER () < max(businesses_m) OVER () THEN
           regr_intercept(loans_k, businesses_m) OVER ()
           + regr_slope(loans_k, businesses_m) OVER () * businesses_m END AS fitted_loans_k,
       CASE WHEN min(businesses_m) OVER () < max(businesses_m) OVER () THEN
           regr_intercept(loan_amount_m, businesses_m) OVER ()
           + regr_slope(loan_amount_m, businesses_m) OVER () * businesses_m END AS fitted_amount_m
FROM (SELECT state, loan_count / 1e3 AS loans_k, loan_amount_m, business_count / 1e6 AS businesses_m
      FROM state_report)
