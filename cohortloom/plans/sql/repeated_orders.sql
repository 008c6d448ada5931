-- uses: sales
SELECT id AS order_id,
       min(id) OVER (PARTITION BY customer_id, status, created_at) AS first_order_id,
       customer_id, status, created_at, revenue
FROM shop_orders LEFT JOIN (SELECT order_id AS id, revenue FROM sales) USING (id)
QUALIFY id > first_order_id
