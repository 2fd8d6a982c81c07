-- uses: line_fields
SELECT file_name, line_no, fields[1] AS lookup_key,
       if(is_count, NULL, fields[2]) AS name,
       if(is_count, try_cast(fields[2] AS BIGINT), NULL) AS business_count
FROM (SELECT *, ends_with(file_name, '_counts.csv') AS is_count FROM line_fields)
WHERE source = 'lookups' AND line_no <> 1 AND len(fields) = 2 AND fields[1] IS NOT NULL
  AND (NOT is_count OR regexp_full_match(coalesce(fields[2], ''), '\d{0,18}'))
