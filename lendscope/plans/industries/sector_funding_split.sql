-- uses: sector_report
SELECT sector,
       CASE sector
           WHEN 'Orchards, Herds, Nets and Timber' THEN 'Orchards & Herds'
           WHEN 'Advice, Design, and Laboratory Work' THEN 'Advice & Design'
           WHEN 'Cleaning, Guarding, Staffing and Refuse Handling' THEN 'Cleaning & Staffing'
           ELSE sector END AS label,
       avg_index,
       if(avg_index > 1, 1, avg_index) AS up_to_parity,
       avg_index - up_to_parity AS above_parity
FROM sector_report
