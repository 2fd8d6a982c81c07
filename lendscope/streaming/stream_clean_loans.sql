-- uses: clean_loans
SELECT * FROM clean_loans
