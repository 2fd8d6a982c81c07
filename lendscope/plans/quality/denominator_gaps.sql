-- uses: level_totals, business_counts
SELECT level, name,
       CASE WHEN b.level IS NULL THEN 'unlisted'
            WHEN t.level IS NULL THEN 'no_loans'
            WHEN business_count IS NULL OR business_count <= 0 THEN 'unusable_count'
            WHEN t.loan_count > business_count THEN 'overfunded' END AS problem,
       business_count, coalesce(t.loan_count, 0) AS loan_count,
       coalesce(dollars, 0)::DECIMAL(28, 2) AS loan_amount
FROM level_totals t FULL JOIN business_counts b USING (level, name)
WHERE problem IS NOT NULL
