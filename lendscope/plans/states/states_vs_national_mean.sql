-- uses: state_rate_fits
SELECT metric, state, value,
       if(metric = 'funded_rate', round_even(mean * 10000, 0) / 10000, mean) AS national_mean,
       CASE WHEN value > national_mean THEN 'above'
            WHEN value < national_mean THEN 'below'
            WHEN value = national_mean THEN 'equal' END AS side
FROM state_rate_fits
