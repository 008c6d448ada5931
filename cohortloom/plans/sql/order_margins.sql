-- uses: sales
SELECT order_id, customer_id, created_at, revenue AS gross_revenue, cogs, margin AS gross_margin
FROM sales
