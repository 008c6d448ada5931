SELECT member.key AS payload_key,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS value_type,
       count(*) AS event_count, count(DISTINCT customer_id) AS customers,
       min(happened_at) AS first_seen, max(happened_at) AS last_seen
FROM shop_events, json_each(payload) AS member
WHERE json_type(payload) = 'OBJECT'
GROUP BY ALL
