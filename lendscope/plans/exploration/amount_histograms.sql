-- Amounts are in cents, so that the edges are compared exactly.
WITH amounts AS (
    SELECT state, (loan_amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM loans WHERE state IS NOT NULL AND loan_amount IS NOT NULL
), bins AS (
    SELECT state, unnest(range(1, 11))::INT AS bin, low, high - low AS span
    FROM (SELECT state, min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
                        max(cents) + if(min(cents) = max(cents), 50, 0) AS high
          FROM amounts GROUP BY state)
)
SELECT state, bin, (10 * low + (bin - 1) * span) / 1000 AS bin_low,
       (10 * low + bin * span) / 1000 AS bin_high,
       count(*) FILTER (10 * (cents - low) >= (bin - 1) * span
                        AND (10 * (cents - low) < bin * span OR bin = 10)) AS loan_count
FROM bins JOIN amounts USING (state)
GROUP BY state, bin, low, span
