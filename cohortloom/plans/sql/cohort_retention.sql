-- uses: window_cohorts
SELECT cohort_month, m0, m1, m2, m3 FROM window_cohorts
