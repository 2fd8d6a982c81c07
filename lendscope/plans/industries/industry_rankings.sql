-- uses: level_comparisons
SELECT level, side, rank::INT AS rank, name, loan_count, avg_index,
       format('{:,.2f}%', avg_index * 100) AS index_text
FROM (
    SELECT *, row_number() OVER (PARTITION BY level ORDER BY avg_index DESC, name) AS top,
              row_number() OVER (PARTITION BY level ORDER BY avg_index, name) AS bottom
    FROM level_comparisons
    WHERE level IN ('industry_group', 'industry') AND avg_index IS NOT NULL
) UNPIVOT (rank FOR side IN (top, bottom))
WHERE rank <= 10
