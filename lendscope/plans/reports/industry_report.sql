-- uses: level_comparisons
SELECT name AS industry, * EXCLUDE (level, name) FROM level_comparisons WHERE level = 'industry'
