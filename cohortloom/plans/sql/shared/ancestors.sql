-- Every customer with themselves and with their referrers up to four steps above.
WITH RECURSIVE climb(root_id, customer_id, depth, above) AS (
    SELECT id, id, 0, referrer_id FROM shop_customers
    UNION ALL
    SELECT id, customer_id, depth + 1, referrer_id
    FROM climb JOIN shop_customers ON id = above AND depth < 4
)
SELECT root_id, customer_id, depth FROM climb
