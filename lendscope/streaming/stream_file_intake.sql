-- uses: state_file_lines
SELECT file_name,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'good') AS good_lines,
       count(*) FILTER (kind = 'bad') AS bad_lines,
       coalesce(sum(try_cast(fields[1] AS DECIMAL(18, 2))) FILTER (kind = 'good'), 0)
           ::DECIMAL(28, 2) AS loan_amount
FROM state_file_lines
GROUP BY file_name
