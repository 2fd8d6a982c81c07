-- The four tables of business counts as one.
SELECT 'state' AS level, state AS name, business_count FROM state_counts
UNION ALL SELECT 'sector', * FROM sector_counts
UNION ALL SELECT 'industry_group', * FROM group_counts
UNION ALL SELECT 'industry', * FROM industry_counts
