-- uses: earliest_touches
SELECT id AS customer_id, campaign, touched_at
FROM shop_customers LEFT JOIN earliest_touches ON id = earliest_touches.customer_id
