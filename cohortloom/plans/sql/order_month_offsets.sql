-- uses: window_members
SELECT id AS order_id, customer_id, first_order_at,
       CAST(date_trunc('month', created_at) AS DATE) AS order_month,
       CAST(month(age(created_at, date_trunc('day', first_order_at))) AS INT) AS wrapped,
       CAST(12 * year(age(created_at, first_order_at)) + month(age(created_at, first_order_at))
            AS INT) AS elapsed,
       CAST(date_diff('month', first_order_at, created_at) AS INT) AS calendar
FROM shop_orders JOIN window_members USING (customer_id)
WHERE status = 'paid'
