-- uses: earliest_touches
SELECT campaign, count(*) AS customers, count(converted_at) AS converted,
       converted / customers AS rate,
       avg(date_diff('microsecond', touched_at, converted_at) / 3600e6) AS mean_hours
FROM (
    SELECT campaign, touched_at, min(created_at) AS converted_at
    FROM earliest_touches AS touch
    LEFT JOIN shop_orders ON shop_orders.customer_id = touch.customer_id AND status = 'paid'
        AND created_at BETWEEN touched_at AND touched_at + INTERVAL 30 DAY
    GROUP BY touch.customer_id, campaign, touched_at
)
GROUP BY campaign
