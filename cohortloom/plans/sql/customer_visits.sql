-- uses: read_events, sales
WITH marked AS (
    SELECT *, coalesce(happened_at > lag(happened_at) OVER own + INTERVAL 30 MINUTE, true) AS opens
    FROM read_events
    WINDOW own AS (PARTITION BY customer_id ORDER BY happened_at, id)
), numbered AS (
    SELECT *, sum(opens::int) OVER (PARTITION BY customer_id ORDER BY happened_at, id) AS visit_no
    FROM marked
), visits AS (
    SELECT customer_id, visit_no::bigint AS visit_no, min(happened_at) AS started_at,
           max(happened_at) AS ended_at, count(*) AS event_count,
           first(campaign ORDER BY happened_at, id) FILTER (campaign IS NOT NULL) AS campaign
    FROM numbered
    GROUP BY 1, 2
)
SELECT v.*, count(order_id) AS orders, coalesce(sum(revenue), 0)::decimal(24, 2) AS revenue,
       coalesce(sum(margin), 0)::decimal(24, 2) AS margin
FROM visits v
LEFT JOIN sales s ON s.customer_id = v.customer_id
    AND created_at BETWEEN started_at AND ended_at + INTERVAL 30 MINUTE
GROUP BY ALL
