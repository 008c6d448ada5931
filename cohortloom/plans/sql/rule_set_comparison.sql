-- uses: window_members, all_time_members, attributed, touches
SELECT window_members.cohort_month AS window_cohort,
       all_time_members.cohort_month AS all_time_cohort,
       count(*) AS customers,
       count(*) FILTER (campaign IS DISTINCT FROM least_campaign) AS campaign_differs
FROM window_members
JOIN all_time_members USING (customer_id)
LEFT JOIN attributed USING (customer_id)
LEFT JOIN (SELECT customer_id, min(campaign) AS least_campaign FROM touches GROUP BY ALL)
    USING (customer_id)
GROUP BY ALL
