-- uses: load_lookup_files
WITH stored(lookup, lookup_key, name, business_count) AS (
    SELECT 'sector_codes', sector_code, sector, NULL::BIGINT FROM sector_codes
    UNION ALL SELECT 'group_codes', group_code, industry_group, NULL FROM group_codes
    UNION ALL SELECT 'industry_codes', naics_code, industry, NULL FROM industry_codes
    UNION ALL SELECT 'state_counts', state, NULL, business_count FROM state_counts
    UNION ALL SELECT 'sector_counts', sector, NULL, business_count FROM sector_counts
    UNION ALL SELECT 'group_counts', industry_group, NULL, business_count FROM group_counts
    UNION ALL SELECT 'industry_counts', industry, NULL, business_count FROM industry_counts
), edition AS (
    SELECT file_name[:-5] AS lookup, lookup_key, name, business_count
    FROM load_lookup_files
    WHERE regexp_full_match(file_name, '((sector|group|industry)_(codes|counts)|state_counts)\.csv')
      AND (name IS NOT NULL OR business_count IS NOT NULL)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, lookup_key)
)
SELECT lookup, lookup_key, coalesce(e.name, s.name) AS name,
       coalesce(e.business_count, s.business_count) AS business_count,
       CASE WHEN s.lookup IS NULL THEN 'inserted'
            WHEN e.lookup IS NULL THEN 'unchanged'
            WHEN e.name = s.name OR e.business_count = s.business_count THEN 'unchanged'
            ELSE 'updated' END AS action
FROM stored s FULL JOIN edition e USING (lookup, lookup_key)
