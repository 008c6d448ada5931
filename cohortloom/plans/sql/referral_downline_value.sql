-- uses: whole_walks, buyers
SELECT reached AS customer_id, count(*) - 1 AS downline_size, max(steps) AS max_depth,
       CAST(ifnull(sum(monetary) FILTER (steps > 0), 0) AS DECIMAL(24, 2)) AS downline_revenue
FROM whole_walks LEFT JOIN buyers USING (customer_id)
GROUP BY reached
