-- uses: merge_state_files, business_counts
WITH cleaned AS (
    SELECT * REPLACE (coalesce(non_profit, 'N') AS non_profit)
    FROM merge_state_files
    JOIN industry_codes USING (naics_code)
    JOIN sector_codes ON sector_code = substr(naics_code, 1, 2)
    JOIN group_codes ON group_code = substr(naics_code, 1, 4)
), totals AS (
    SELECT report, group_key, count(*) AS loan_count,
           sum(loan_amount)::DECIMAL(28, 2) AS loan_amount, sum(jobs_retained)::BIGINT AS jobs
    FROM (SELECT * FROM cleaned WHERE COLUMNS(*) IS NOT NULL)
    UNPIVOT (group_key FOR report IN (state, sector, industry_group, industry, business_type,
                                      race_ethnicity, gender, veteran, non_profit))
    GROUP BY report, group_key
)
SELECT totals.*, business_count, loan_count / nullif(business_count, 0) AS funded_rate,
       loan_amount::DOUBLE / loan_count
           / nullif(sum(loan_amount) OVER whole / sum(loan_count) OVER whole, 0) AS avg_index
FROM totals LEFT JOIN business_counts ON level = report AND name = group_key
WHERE level IS NOT NULL OR report NOT IN ('state', 'sector', 'industry_group', 'industry')
WINDOW whole AS (PARTITION BY report)
