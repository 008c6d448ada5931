-- uses: all_time_report
SELECT * EXCLUDE (rules) FROM all_time_report WHERE rules = 'calendar'
