-- uses: sales, read_events
SELECT customer_id, ifnull(seen, 0) AS event_count, count(*) * ifnull(seen, 1) AS freq,
       max(created_at) AS recency_date,
       CAST(sum(exact_revenue) * ifnull(seen, 1) AS DECIMAL(28, 2)) AS monetary, campaign
FROM sales
LEFT JOIN (
    SELECT customer_id, count(*) AS seen, min(campaign) AS campaign FROM read_events GROUP BY ALL
) USING (customer_id)
GROUP BY customer_id, seen, campaign
