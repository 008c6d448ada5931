-- uses: priced_lines
SELECT order_id, product_id, qty, cost, CAST(line_revenue AS DECIMAL(30, 8)) AS line_revenue,
       CAST(line_cost AS DECIMAL(23, 4)) AS line_cost
FROM priced_lines
