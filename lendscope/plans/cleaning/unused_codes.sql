-- uses: clean_loans
SELECT 'sector' AS level, sector_code AS code, sector AS name FROM sector_codes
WHERE sector_code NOT IN (SELECT sector_code FROM clean_loans)
UNION ALL
SELECT 'industry_group', group_code, industry_group FROM group_codes
WHERE group_code NOT IN (SELECT group_code FROM clean_loans)
UNION ALL
SELECT 'industry', naics_code, industry FROM industry_codes
WHERE naics_code NOT IN (SELECT naics_code FROM clean_loans)
