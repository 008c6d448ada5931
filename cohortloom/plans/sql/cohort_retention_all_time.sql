-- uses: all_time_report
SELECT DISTINCT cohort_month, m0, m1, m2, m3
FROM all_time_report
WHERE rules = 'calendar' AND orders > 0
