-- uses: member_detail
SELECT CAST(grouping(cohort_month, campaign, referred) AS INT) AS level,
       cohort_month, campaign, referred, count(*) AS members,
       count(nullif(orders, 0)) AS buyers, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue,
       CAST(sum(margin) AS DECIMAL(24, 2)) AS margin
FROM (
    SELECT *, referrer_id IS NOT NULL AS referred
    FROM member_detail LEFT JOIN shop_customers ON id = customer_id
)
GROUP BY CUBE (cohort_month, campaign, referred)
HAVING members > 0
