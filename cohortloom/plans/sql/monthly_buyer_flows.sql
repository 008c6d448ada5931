WITH bought AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS order_month
    FROM shop_orders
    WHERE status = 'paid'
),
standing AS (
    SELECT order_month, order_month IN months AS buys, list_min(months) < order_month AS known,
           CAST(order_month - INTERVAL 1 MONTH AS DATE) IN months AS just_bought
    FROM (SELECT DISTINCT order_month FROM bought)
    JOIN (SELECT list(order_month) AS months FROM bought GROUP BY customer_id)
      ON list_min(months) <= order_month
)
SELECT order_month, count(*) FILTER (buys) AS buyers,
       count(*) FILTER (buys AND NOT known) AS new_buyers,
       count(*) FILTER (buys AND just_bought) AS retained,
       count(*) FILTER (buys AND known AND NOT just_bought) AS returned,
       count(*) FILTER (just_bought AND NOT buys) AS lapsed
FROM standing
GROUP BY ALL
