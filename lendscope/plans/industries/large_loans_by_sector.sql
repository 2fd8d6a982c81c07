SELECT sector,
       count(*) FILTER (loan_range LIKE 'a%') AS band_a,
       count(*) FILTER (loan_range LIKE 'b%') AS band_b,
       count(*) FILTER (loan_range LIKE 'c%') AS band_c,
       count(*) FILTER (loan_range LIKE 'd%') AS band_d,
       count(*) FILTER (loan_range LIKE 'e%') AS band_e,
       count(*) - band_a - band_b - band_c - band_d - band_e AS band_other,
       count(*) AS loan_count, sum(jobs_retained)::BIGINT AS jobs,
       count(*) / sum(count(*)) OVER () AS loan_share
FROM large_loans
JOIN industry_codes USING (naics_code)
JOIN sector_codes ON sector_code = substr(naics_code, 1, 2)
JOIN group_codes ON group_code = substr(naics_code, 1, 4)
WHERE COLUMNS(* EXCLUDE (non_profit)) IS NOT NULL
GROUP BY sector
