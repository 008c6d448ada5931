-- uses: touches
SELECT customer_id, campaign, happened_at AS valid_from,
       lead(happened_at) OVER (PARTITION BY customer_id ORDER BY id) AS valid_to,
       valid_to IS NULL AS "current"
FROM touches
