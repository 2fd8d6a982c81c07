-- uses: merge_state_files
WITH counts AS (
    SELECT state, column_name, value,
           count(*) FILTER (side = 'old') AS held, count(*) FILTER (side = 'new') AS came
    FROM (SELECT 'old' AS side, COLUMNS(*)::VARCHAR FROM loans
          UNION ALL
          SELECT 'new', COLUMNS(*)::VARCHAR FROM merge_state_files)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side, state))))
    WHERE state IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT state, column_name, if(held = 0, came, 0) AS unseen,
           nullif(sum(held) OVER whole, 0) AS all_held, nullif(sum(came) OVER whole, 0) AS all_came,
           abs(held / all_held - came / all_came) AS gap,
           abs(sum(held) OVER so_far / all_held - sum(came) OVER so_far / all_came) AS running_gap
    FROM counts
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY state, column_name),
           so_far AS (PARTITION BY state, column_name ORDER BY try_cast(value AS DECIMAL(18, 2)))
), distances AS (
    SELECT state, column_name, sum(unseen) AS unseen,
           if(column_name IN ('loan_amount', 'jobs_retained'), max(running_gap), sum(gap) / 2) AS far
    FROM gaps
    GROUP BY state, column_name
)
SELECT state, column_name, sum(held)::BIGINT AS old_rows, sum(came)::BIGINT AS new_rows,
       sum(if(value IS NULL, held, 0)) / nullif(old_rows, 0) AS old_null_rate,
       sum(if(value IS NULL, came, 0)) / nullif(new_rows, 0) AS new_null_rate,
       coalesce(max(unseen), 0)::BIGINT AS unseen_count, max(far) AS distance
FROM counts LEFT JOIN distances USING (state, column_name)
GROUP BY state, column_name
