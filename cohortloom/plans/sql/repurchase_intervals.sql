-- uses: all_time_members
WITH waits AS (
    SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT customer_id, CAST(created_at AS DATE) AS day
        FROM shop_orders
        WHERE status = 'paid'
    )
    QUALIFY gap IS NOT NULL
)
SELECT cohort_month, count(DISTINCT customer_id) AS repeat_buyers, count(*) AS gaps,
       avg(gap) AS mean_days,
       CAST(list_sort(list(gap))[(count(*) + 1) // 2] AS INT) AS median_days,
       CAST(list_sort(list(gap))[(9 * count(*) + 9) // 10] AS INT) AS p90_days
FROM waits JOIN all_time_members USING (customer_id)
GROUP BY cohort_month
