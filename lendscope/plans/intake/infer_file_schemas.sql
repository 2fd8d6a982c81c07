-- uses: line_fields
WITH headings AS (
    SELECT file_name, content AS header, len(names) AS width, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INT AS position
    FROM (SELECT *, string_split(content, ',') AS names FROM line_fields)
    WHERE source = 'loans' AND line_no = 1
), cells AS (
    SELECT h.file_name, h.position, h.column_name, l.fields[h.position] AS value
    FROM headings h
    LEFT JOIN line_fields l ON l.source = 'loans' AND l.file_name = h.file_name
         AND len(l.fields) = h.width AND l.content NOT IN ('', h.header)
)
SELECT file_name, position, column_name, count(value) AS non_null_count,
       CASE WHEN bool_and(regexp_full_match(value, '-?\d+'))
                 AND count(try_cast(value AS INT)) = count(value) THEN 'int'
            WHEN bool_and(regexp_full_match(value, '-?\d+'))
                 AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_name, position, column_name
