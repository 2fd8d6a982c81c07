-- uses: level_comparisons
SELECT name AS industry_group, * EXCLUDE (level, name)
FROM level_comparisons
WHERE level = 'industry_group'
