-- The complete loans whose code is named at all three levels.
SELECT l.* REPLACE (coalesce(l.non_profit, 'N') AS non_profit),
       s.sector_code, s.sector, g.group_code, g.industry_group, i.industry
FROM (SELECT * FROM loans WHERE COLUMNS(* EXCLUDE (non_profit)) IS NOT NULL) l
JOIN sector_codes s ON s.sector_code = substr(l.naics_code, 1, 2)
JOIN group_codes g ON g.group_code = substr(l.naics_code, 1, 4)
JOIN industry_codes i ON i.naics_code = l.naics_code
WHERE s.sector IS NOT NULL AND g.industry_group IS NOT NULL AND i.industry IS NOT NULL
