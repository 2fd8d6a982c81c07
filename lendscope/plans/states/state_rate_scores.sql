-- The tail is the density integrated by Simpson's rule over the ten deviations beyond the value.
-- uses: state_rate_fits
SELECT * EXCLUDE (far_tail),
       exp(-z * z / 2) / (sd * sqrt(2 * pi())) AS density,
       100 * if(z >= 0, far_tail, 1 - far_tail) AS upper_tail_pct,
       z IS NOT NULL AND value NOT BETWEEN lower_bound AND upper_bound AS is_outlier
FROM (
    SELECT *, list_sum([
        if(step IN (0, 10000), 1, 2 + step % 2 * 2) * exp(-pow(abs(z) + step / 1000, 2) / 2)
        FOR step IN range(10001)
    ]) / 3000 / sqrt(2 * pi()) AS far_tail
    FROM (SELECT *, (value - mean) / nullif(sd, 0) AS z FROM state_rate_fits)
)
