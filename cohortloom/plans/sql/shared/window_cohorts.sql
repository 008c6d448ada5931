-- uses: window_sales
-- A mean of up to three amounts is a multiple of a sixth of a cent, so four places decide its cent.
SELECT *,
       CAST(CAST(avg(revenue) OVER recent AS DECIMAL(18, 4)) AS DECIMAL(14, 2)) AS rev_ma3,
       CAST(CAST(avg(margin) OVER recent AS DECIMAL(18, 4)) AS DECIMAL(14, 2)) AS mar_ma3
FROM (
    SELECT cohort_month,
           CAST(sum(revenue) AS DECIMAL(14, 2)) AS revenue,
           CAST(sum(margin) AS DECIMAL(14, 2)) AS margin,
           CAST(count(DISTINCT if(months_since_first = 0, customer_id, NULL)) AS INT) AS m0,
           CAST(count(DISTINCT if(months_since_first = 1, customer_id, NULL)) AS INT) AS m1,
           CAST(count(DISTINCT if(months_since_first = 2, customer_id, NULL)) AS INT) AS m2,
           CAST(count(DISTINCT if(months_since_first = 3, customer_id, NULL)) AS INT) AS m3
    FROM window_sales
    GROUP BY ALL
)
WINDOW recent AS (ORDER BY cohort_month ROWS 2 PRECEDING)
