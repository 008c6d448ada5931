-- uses: read_events
SELECT CAST(happened_at AS DATE) AS event_day, campaign, count(*) AS event_count,
       count(DISTINCT customer_id) AS customers
FROM read_events
GROUP BY ALL
