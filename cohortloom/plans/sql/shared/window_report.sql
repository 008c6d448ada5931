-- uses: member_detail, window_cohorts
SELECT cohort_month, campaign, customers, orders,
       ifnull(revenue, 0) AS revenue, ifnull(margin, 0) AS margin, rev_ma3, mar_ma3,
       ifnull(COLUMNS('^(m\d)$'), 0) AS '\1', direct_refs, indirect_refs
FROM (
    SELECT cohort_month, campaign, direct_refs, indirect_refs,
           CAST(count_if(orders > 0) AS INT) AS customers, CAST(sum(orders) AS INT) AS orders
    FROM member_detail
    GROUP BY ALL
)
LEFT JOIN window_cohorts USING (cohort_month)
