-- Every event with its campaign under each reading of the payload.
SELECT id, customer_id, happened_at,
       len(present) > 0 AS has_campaign_key,
       [v.text FOR v IN present IF v.type <> 'NULL'][1] AS campaign,
       [ifnull(v.text, 'null') FOR v IN present][1] AS campaign_literal,
       [v.text FOR v IN present IF v.type NOT IN ('NULL', 'ARRAY', 'OBJECT')][1] AS campaign_scalar
FROM (
    SELECT *, [{'type': json_type(payload, path), 'text': json_extract_string(payload, path)}
               FOR path IN ['$.utm_campaign', '$.campaign']
               IF json_exists(payload, path)] AS present
    FROM shop_events
)
