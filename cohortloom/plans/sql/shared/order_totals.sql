-- uses: priced_lines
SELECT order_id, sum(line_revenue) AS exact_revenue, sum(line_cost) AS exact_cost
FROM priced_lines
GROUP BY ALL
