-- uses: window_members, sales
SELECT order_id, customer_id, cohort_month,
       CAST(date_trunc('month', created_at) AS DATE) AS order_month,
       CAST(month(age(created_at, date_trunc('day', first_order_at))) AS INT) AS months_since_first,
       revenue, margin
FROM sales JOIN window_members USING (customer_id)
