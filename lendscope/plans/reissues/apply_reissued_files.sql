-- uses: loan_versions
SELECT * FROM loan_versions
QUALIFY released_on IS NOT DISTINCT FROM max(released_on) OVER (PARTITION BY state)
