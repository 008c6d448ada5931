-- uses: window_members, buyers
SELECT cohort_month, count(*) AS members, count(freq) AS buyers,
       CAST(ifnull(sum(freq), 0) AS BIGINT) AS orders,
       CAST(ifnull(sum(monetary), 0) AS DECIMAL(14, 2)) AS revenue,
       CAST(ifnull(sum(earned), 0) AS DECIMAL(14, 2)) AS margin
FROM window_members LEFT JOIN buyers USING (customer_id)
GROUP BY cohort_month
