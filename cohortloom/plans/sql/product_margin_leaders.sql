-- uses: priced_lines
SELECT quarter_start,
       CAST(row_number() OVER (PARTITION BY quarter_start ORDER BY margin DESC, product_id) AS INT)
           AS position,
       product_id, units, revenue, margin
FROM (
    SELECT CAST(date_trunc('quarter', created_at) AS DATE) AS quarter_start, product_id,
           CAST(sum(qty) AS BIGINT) AS units, CAST(sum(line_revenue) AS DECIMAL(24, 2)) AS revenue,
           CAST(sum(line_revenue - line_cost) AS DECIMAL(24, 2)) AS margin
    FROM priced_lines JOIN shop_orders ON id = order_id
    WHERE status = 'paid'
    GROUP BY ALL
)
QUALIFY position <= 10
