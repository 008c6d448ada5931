-- uses: window_cohorts
SELECT cohort_month, revenue, margin, rev_ma3, mar_ma3 FROM window_cohorts
