-- uses: read_events
SELECT id, customer_id, happened_at, campaign FROM read_events WHERE has_campaign_key
