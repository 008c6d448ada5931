-- uses: order_totals
SELECT order_id, customer_id, created_at, exact_revenue,
       CAST(round(exact_revenue, 2) AS DECIMAL(14, 2)) AS revenue,
       CAST(round(exact_cost, 2) AS DECIMAL(14, 2)) AS cogs,
       CAST(revenue - cogs AS DECIMAL(14, 2)) AS margin
FROM shop_orders JOIN order_totals ON id = order_id
WHERE status = 'paid'
