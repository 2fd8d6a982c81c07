-- uses: state_rate_scores
SELECT * EXCLUDE (metric) RENAME (value AS funded_rate)
FROM state_rate_scores
WHERE metric = 'funded_rate'
