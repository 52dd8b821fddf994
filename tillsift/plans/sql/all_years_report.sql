SELECT * FROM all_years_report
