-- The customers acquired in 2025.
SELECT customer_id, min(created_at) AS first_order_at,
       CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month
FROM shop_orders
WHERE year(created_at) = 2025
GROUP BY customer_id
