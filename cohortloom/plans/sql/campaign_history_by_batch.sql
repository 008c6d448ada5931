-- uses: decided_events
SELECT opener.customer_id, campaign_scalar AS campaign, happened_at AS valid_from, valid_to,
       valid_to IS NULL AS "current"
FROM decided_events AS opener
ASOF LEFT JOIN (
    SELECT customer_id, batch_id, arg_min(happened_at, request_id) AS valid_to
    FROM decided_events
    WHERE outcome = 'accepted'
    GROUP BY ALL
) AS closer ON opener.customer_id = closer.customer_id AND opener.batch_id < closer.batch_id
WHERE campaign_scalar IS NOT NULL
