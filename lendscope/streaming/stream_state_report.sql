-- uses: state_report
SELECT * FROM state_report
