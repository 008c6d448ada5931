-- uses: touches
SELECT month_start, campaign, count(*) AS customers
FROM (
    FROM (SELECT DISTINCT CAST(date_trunc('month', happened_at) AS DATE) AS month_start
          FROM shop_events)
    JOIN touches ON happened_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, customer_id ORDER BY happened_at DESC, id DESC) = 1
)
GROUP BY ALL
