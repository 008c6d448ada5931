-- uses: whole_walks
SELECT customer_id, list_min(path) AS cycle_id, steps + 1 AS cycle_length
FROM whole_walks
WHERE above = customer_id
