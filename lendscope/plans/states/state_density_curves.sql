-- uses: state_rate_fits
SELECT metric, point::INT AS point,
       mean + 3.090232306167813 * sd * (2 * point / 999 - 1) AS x,
       exp(-pow((x - mean) / sd, 2) / 2) / (sd * sqrt(2 * pi())) AS density,
       lower_bound, upper_bound, x NOT BETWEEN lower_bound AND upper_bound AS in_tail
FROM (
    SELECT *, unnest(range(1000)) AS point
    FROM (SELECT DISTINCT metric, mean, sd, lower_bound, upper_bound FROM state_rate_fits)
    WHERE sd > 0
)
