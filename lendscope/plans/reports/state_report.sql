-- uses: level_comparisons
SELECT name AS state, * EXCLUDE (level, name) FROM level_comparisons WHERE level = 'state'
