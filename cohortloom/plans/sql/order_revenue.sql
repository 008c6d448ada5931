-- uses: order_totals
SELECT order_id, CAST(round(exact_revenue, 2) AS DECIMAL(14, 2)) AS revenue,
       CAST(round(exact_cost, 2) AS DECIMAL(14, 2)) AS cogs
FROM order_totals
