-- uses: business_counts
WITH codes(level, code, name, has_parent) AS (
    SELECT 'sector', *, true FROM sector_codes
    UNION ALL
    SELECT 'industry_group', *, group_code[:2] IN (SELECT sector_code FROM sector_codes)
    FROM group_codes
    UNION ALL
    SELECT 'industry', *, naics_code[:4] IN (SELECT group_code FROM group_codes) FROM industry_codes
), sums AS (
    SELECT sector, business_count AS stated, (
        SELECT coalesce(sum(g.business_count), 0)::BIGINT FROM group_counts g
        WHERE g.industry_group IN (
            SELECT industry_group FROM group_codes JOIN sector_codes ON sector_code = group_code[:2]
            WHERE sector_codes.sector = s.sector)
    ) AS summed
    FROM sector_counts s
)
SELECT 'sum_differs' AS finding, 'sector' AS level, sector AS item, stated, summed
FROM sums WHERE stated <> summed
UNION SELECT 'no_parent', level, code, NULL, NULL FROM codes WHERE NOT has_parent
UNION SELECT 'no_name', level, code, NULL, NULL FROM codes WHERE name IS NULL
UNION SELECT 'no_count', level, name, NULL, NULL
      FROM codes ANTI JOIN business_counts USING (level, name) WHERE name IS NOT NULL
UNION SELECT 'no_code', level, name, NULL, NULL
      FROM business_counts ANTI JOIN codes USING (level, name) WHERE level <> 'state'
