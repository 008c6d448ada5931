SELECT customer_id, count(*) AS event_count
FROM shop_events
GROUP BY customer_id
HAVING 1000 * event_count >= (SELECT count(*) FROM shop_events)
