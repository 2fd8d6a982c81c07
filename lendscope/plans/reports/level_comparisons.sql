-- The rows of the four reports that compare loans with business counts.
-- uses: level_totals, business_counts
SELECT level, name, loan_count, business_count,
       dollars::DOUBLE / 1e6 AS loan_amount_m,
       jobs / 1e3 AS jobs_k,
       jobs_k / nullif(loan_amount_m, 0) AS jobs_per_amount,
       loan_count / nullif(business_count, 0) AS funded_rate,
       overall_avg,
       (dollars * 100)::DOUBLE / (loan_count * 100) AS group_avg,
       group_avg - overall_avg AS avg_diff,
       group_avg / nullif(overall_avg, 0) AS avg_index
FROM (
    SELECT *, sum(dollars) OVER report / sum(loan_count) OVER report AS overall_avg
    FROM level_totals JOIN business_counts USING (level, name)
    WINDOW report AS (PARTITION BY level)
)
