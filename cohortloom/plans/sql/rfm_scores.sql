-- uses: buyers
SELECT customer_id, recency_date, freq, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_date) - 1) // count(*) OVER () AS INT)
           AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY freq) - 1) // count(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INT) AS m_score
FROM buyers
