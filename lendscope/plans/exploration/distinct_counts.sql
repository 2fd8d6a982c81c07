-- uses: clean_loans
UNPIVOT (
    SELECT count(DISTINCT COLUMNS(*))
    FROM (SELECT state, city, zip, lender, business_type, sector, industry_group, industry
          FROM clean_loans)
) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
