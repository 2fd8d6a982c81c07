-- uses: line_fields
SELECT file_name, fields,
       CASE WHEN content = '' THEN 'blank'
            WHEN starts_with(content, 'LoanAmount,') THEN 'header'
            WHEN len(fields) = 14
                 AND regexp_full_match(coalesce(fields[1], '0'), '-?\d{1,16}(\.\d\d?)?')
                 AND regexp_full_match(coalesce(fields[11], '0'), '-?\d+')
                 AND try_cast(coalesce(fields[11], '0') AS INT) IS NOT NULL THEN 'good'
            ELSE 'bad' END AS kind
FROM line_fields
WHERE source = 'loans' AND starts_with(file_name, 'small/')
