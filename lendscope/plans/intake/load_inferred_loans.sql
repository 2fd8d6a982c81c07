-- uses: state_file_lines
WITH headings AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
    FROM (SELECT ['LoanAmount', 'City', 'State', 'Zip', 'NAICSCode', 'BusinessType',
                  'RaceEthnicity', 'Gender', 'Veteran', 'NonProfit', 'JobsRetained', 'DateApproved',
                  'Lender', 'CD'] AS names)
), cells AS (
    SELECT unnest(fields) AS value, generate_subscripts(fields, 1) AS place
    FROM state_file_lines
    WHERE kind = 'good'
)
SELECT position, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '-?\d+'))
                 AND count(try_cast(value AS INT)) = count(value) THEN 'int'
            WHEN bool_and(regexp_full_match(value, '-?\d+'))
                 AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(place) AS row_count, count(value) AS non_null_count,
       CASE inferred_type WHEN 'string' THEN count(DISTINCT value)
                          WHEN 'double' THEN count(DISTINCT try_cast(value AS DOUBLE))
                          ELSE count(DISTINCT try_cast(value AS BIGINT)) END AS distinct_count,
       if(inferred_type = 'string', NULL, sum(try_cast(value AS DOUBLE))) AS total
FROM headings LEFT JOIN cells ON place = position
GROUP BY position, column_name
