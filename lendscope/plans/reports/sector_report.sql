-- uses: level_comparisons
SELECT name AS sector,
       * EXCLUDE (level, name)
         REPLACE (round_even(jobs_per_amount * 100, 0) / 100 AS jobs_per_amount)
FROM level_comparisons
WHERE level = 'sector'
