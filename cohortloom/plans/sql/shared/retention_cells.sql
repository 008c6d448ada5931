-- uses: all_time_members
WITH ordered AS (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS order_month
    FROM shop_orders JOIN all_time_members USING (customer_id)
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INT) AS age, members,
       ifnull(paying, 0) AS buyers, ifnull(paying, 0) / members AS rate
FROM (SELECT cohort_month, count(*) AS members FROM all_time_members GROUP BY ALL)
JOIN (SELECT DISTINCT order_month FROM ordered) ON order_month >= cohort_month
LEFT JOIN (
    SELECT cohort_month, order_month, count(DISTINCT customer_id) AS paying
    FROM ordered
    WHERE status = 'paid'
    GROUP BY ALL
) USING (cohort_month, order_month)
