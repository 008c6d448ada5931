-- uses: strict_payloads
SELECT *,
       CASE WHEN customer_id IS NULL OR happened_at IS NULL OR payload IS NULL THEN 'null'
            WHEN NOT is_strict THEN 'json'
            WHEN NOT is_known THEN 'orphan'
            ELSE 'accepted' END AS outcome,
       if(outcome = 'accepted', payload, '{}') AS document,
       [json_extract_string(document, path) FOR path IN ['$.utm_campaign', '$.campaign']
        IF json_type(document, path) <> 'NULL'][1] AS campaign,
       [json_extract_string(document, path) FOR path IN ['$.utm_campaign', '$.campaign']
        IF json_type(document, path) NOT IN ('NULL', 'ARRAY', 'OBJECT')][1] AS campaign_scalar
FROM (
    SELECT DISTINCT request_id, batch_id, customer_id, payload,
           if(time_omitted, received_at, happened_at) AS happened_at,
           payload IN (FROM strict_payloads) AS is_strict,
           customer_id IN (SELECT id FROM shop_customers) AS is_known
    FROM inbox_events
)
