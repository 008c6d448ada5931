-- Every customer with each distinct customer that their chain of referrers reaches.
WITH RECURSIVE climb(customer_id, reached, path, above) AS (
    SELECT id, id, [id], referrer_id FROM shop_customers
    UNION ALL
    SELECT customer_id, id, list_append(path, id), referrer_id
    FROM climb JOIN shop_customers ON id = above
    WHERE NOT list_contains(path, id)
)
SELECT *, CAST(len(path) - 1 AS INT) AS steps FROM climb
