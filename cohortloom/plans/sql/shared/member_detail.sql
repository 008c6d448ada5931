-- uses: window_members, buyers, attributed, referral_counts
SELECT customer_id, CAST(first_order_at AS DATE) AS first_order_date, cohort_month,
       if(freq > 0, campaign, NULL) AS campaign, ifnull(freq, 0) AS orders,
       ifnull(monetary, 0) AS revenue, ifnull(earned, 0) AS margin,
       ifnull(direct_refs, 0) AS direct_refs, ifnull(indirect_refs, 0) AS indirect_refs
FROM window_members
LEFT JOIN buyers USING (customer_id)
LEFT JOIN attributed USING (customer_id)
LEFT JOIN referral_counts ON root_id = customer_id
