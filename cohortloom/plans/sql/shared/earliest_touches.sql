-- uses: read_events
SELECT customer_id, id AS event_id, happened_at AS touched_at, campaign
FROM read_events
WHERE has_campaign_key
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY happened_at, id) = 1
