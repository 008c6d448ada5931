-- uses: touches, decided_events
SELECT customer_id, campaign, happened_at AS valid_from,
       lead(happened_at) OVER (PARTITION BY customer_id ORDER BY is_new, id) AS valid_to,
       valid_to IS NULL AS "current"
FROM (
    SELECT false AS is_new, id, customer_id, happened_at, campaign FROM touches
    UNION ALL
    SELECT true, request_id, customer_id, happened_at, campaign FROM decided_events
)
WHERE campaign IS NOT NULL
