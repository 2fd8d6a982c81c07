WITH counts AS (
    SELECT 'loans' AS table_name, *, (SELECT count(*) FROM loans) AS row_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM loans) ON COLUMNS(*))
    UNION ALL
    SELECT 'large_loans', *, (SELECT count(*) FROM large_loans)
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM large_loans) ON COLUMNS(*))
)
SELECT counts.table_name, column_name, ordinal_position::INT AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type,
       value AS non_null_count, row_count,
       (count(*) OVER (PARTITION BY counts.table_name))::INT AS column_count
FROM counts
JOIN information_schema.columns c ON c.table_name = counts.table_name AND column_name = name
