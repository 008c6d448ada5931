-- uses: ancestors, buyers
SELECT root_id, depth, count(*) AS referred, count(freq) AS buyers,
       CAST(ifnull(sum(monetary), 0) AS DECIMAL(24, 2)) AS revenue
FROM ancestors LEFT JOIN buyers USING (customer_id)
WHERE depth > 0
GROUP BY root_id, depth
