-- Both rates of every state, with the normal fitted across states.
-- uses: state_report
SELECT *, round_even((mean - 1.959963984540054 * sd) * 100, 0) / 100 AS lower_bound,
          round_even((mean + 1.959963984540054 * sd) * 100, 0) / 100 AS upper_bound
FROM (
    SELECT metric, state, value, avg(value) OVER rate AS mean, stddev_samp(value) OVER rate AS sd
    FROM state_report UNPIVOT INCLUDE NULLS (value FOR metric IN (funded_rate, jobs_per_amount))
    WINDOW rate AS (PARTITION BY metric)
)
