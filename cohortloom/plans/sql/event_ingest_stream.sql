-- uses: decided_events
SELECT request_id, outcome, customer_id, happened_at, campaign FROM decided_events
