SELECT id, customer_id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS order_month
FROM shop_orders
WHERE status = 'paid' AND year(created_at) = 2025
