-- Both axes are in hundredths, so that the edges are compared exactly.
WITH points AS (
    SELECT state, (loan_amount::DECIMAL(38, 2) * 100)::HUGEINT AS x,
           jobs_retained::HUGEINT * 100 AS y
    FROM loans WHERE state IS NOT NULL AND loan_amount IS NOT NULL AND jobs_retained IS NOT NULL
), axes AS (
    SELECT state,
           min(x) - if(min(x) = max(x), 50, 0) AS x_low,
           min(y) - if(min(y) = max(y), 50, 0) AS y_low,
           if(min(x) = max(x), 100, max(x) - min(x)) AS x_span,
           if(min(y) = max(y), 100, max(y) - min(y)) AS y_span
    FROM points GROUP BY state
)
SELECT *, count(*) AS loan_count
FROM (
    SELECT state,
           least(10 * (x - x_low) // x_span + 1, 10)::INT AS amount_bin,
           least(10 * (y - y_low) // y_span + 1, 10)::INT AS jobs_bin,
           (10 * x_low + (amount_bin - 1) * x_span) / 1000 AS amount_low,
           (10 * y_low + (jobs_bin - 1) * y_span) / 1000 AS jobs_low
    FROM points JOIN axes USING (state)
)
GROUP BY ALL
