-- uses: sales, touches
SELECT campaign, sum(1 / sharers) AS credited_sales,
       sum(CAST(revenue AS DOUBLE) / sharers) AS credited_revenue
FROM (
    SELECT campaign, revenue, count(*) OVER (PARTITION BY order_id) AS sharers
    FROM sales
    LEFT JOIN (SELECT DISTINCT customer_id AS touched, campaign, happened_at FROM touches)
        ON touched = customer_id AND happened_at BETWEEN created_at - INTERVAL 30 DAY AND created_at
)
GROUP BY campaign
