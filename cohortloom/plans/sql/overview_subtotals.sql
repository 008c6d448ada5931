-- uses: window_report
SELECT CASE grouping(cohort_month, campaign) WHEN 0 THEN 'campaign' WHEN 1 THEN 'cohort'
            ELSE 'total' END AS level,
       cohort_month, campaign, CAST(sum(COLUMNS('^(revenue|margin)$')) AS DECIMAL(24, 2)) AS '\1'
FROM window_report
GROUP BY ROLLUP (cohort_month, campaign)
