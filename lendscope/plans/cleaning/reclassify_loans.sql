-- uses: clean_loans, upsert_lookups
WITH old_names AS (
    SELECT DISTINCT naics_code AS old_code, sector AS old_sector,
                    industry_group AS old_industry_group, industry AS old_industry
    FROM clean_loans
)
SELECT l.* REPLACE (coalesce(l.non_profit, 'N') AS non_profit),
       s.lookup_key AS sector_code, s.name AS sector,
       g.lookup_key AS group_code, g.name AS industry_group, i.name AS industry,
       if(old_code IS NULL, 'recovered', 'relabelled') AS change,
       old_sector, old_industry_group, old_industry
FROM (SELECT * FROM loans WHERE COLUMNS(* EXCLUDE (non_profit)) IS NOT NULL) l
JOIN upsert_lookups s ON s.lookup = 'sector_codes' AND s.lookup_key = substr(l.naics_code, 1, 2)
JOIN upsert_lookups g ON g.lookup = 'group_codes' AND g.lookup_key = substr(l.naics_code, 1, 4)
JOIN upsert_lookups i ON i.lookup = 'industry_codes' AND i.lookup_key = l.naics_code
LEFT JOIN old_names ON old_code = l.naics_code
WHERE s.name || g.name || i.name IS NOT NULL
  AND (old_code IS NULL OR s.name <> old_sector OR g.name <> old_industry_group
       OR i.name <> old_industry)
