-- uses: sales, touches
SELECT order_id, sales.customer_id, revenue, campaign, touched_at
FROM sales
ASOF LEFT JOIN (
    SELECT customer_id, happened_at AS touched_at, arg_max(campaign, id) AS campaign
    FROM touches
    GROUP BY ALL
) AS instants ON sales.customer_id = instants.customer_id AND created_at >= touched_at
