-- Every code found on loans, with the first level at which it is unknown.
SELECT naics_code,
       CASE WHEN sector IS NULL THEN 'sector'
            WHEN industry_group IS NULL THEN 'industry_group'
            WHEN industry IS NULL THEN 'industry' END AS missing_level
FROM (SELECT DISTINCT naics_code FROM loans WHERE naics_code IS NOT NULL)
LEFT JOIN industry_codes USING (naics_code)
LEFT JOIN sector_codes ON sector_code = substr(naics_code, 1, 2)
LEFT JOIN group_codes ON group_code = substr(naics_code, 1, 4)
