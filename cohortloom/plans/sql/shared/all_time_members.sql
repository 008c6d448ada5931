-- Every customer with an order.
SELECT customer_id, min(created_at) AS first_order_at,
       CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month
FROM shop_orders
GROUP BY customer_id
