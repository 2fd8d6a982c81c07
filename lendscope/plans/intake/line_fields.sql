-- Every delivered line with its unquoted fields, which are null if its quoting is not strict.
SELECT source, file_name, line_no, content,
       CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
       ] END AS fields
FROM (
    SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS content
    FROM (SELECT 'loans' AS source, * FROM loan_lines
          UNION ALL
          SELECT 'lookups', * FROM lookup_lines)
)
