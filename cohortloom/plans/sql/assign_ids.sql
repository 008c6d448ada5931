SELECT DISTINCT request_id,
       dense_rank() OVER (ORDER BY request_id)
           + (SELECT greatest(max(id), 0) FROM shop_events) AS id
FROM inbox_events
