-- uses: sales
SELECT customer_id, count(*) AS freq, max(created_at) AS recency_date,
       CAST(sum(revenue) AS DECIMAL(14, 2)) AS monetary,
       CAST(sum(margin) AS DECIMAL(14, 2)) AS earned
FROM sales
GROUP BY ALL
