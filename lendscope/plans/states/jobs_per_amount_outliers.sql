-- uses: state_rate_scores
SELECT * EXCLUDE (metric) RENAME (value AS jobs_per_amount)
FROM state_rate_scores
WHERE metric = 'jobs_per_amount'
