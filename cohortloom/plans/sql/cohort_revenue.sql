-- uses: window_cohorts
SELECT cohort_month, revenue::decimal(24, 2) AS revenue, margin::decimal(24, 2) AS margin
FROM window_cohorts
