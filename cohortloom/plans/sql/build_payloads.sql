-- uses: read_events
SELECT id, customer_id, campaign,
       CAST(to_json({'customer_id': customer_id, 'utm_campaign': campaign}) AS VARCHAR) AS payload
FROM read_events
