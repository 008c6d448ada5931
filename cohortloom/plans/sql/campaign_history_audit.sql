-- uses: periods
SELECT customer_id, count(*) AS periods, count(*) FILTER (valid_to < valid_from) AS backward,
       count(*) FILTER (valid_to = valid_from) AS zero_length,
       count(*) - count(DISTINCT (campaign, valid_from)) AS repeated_keys
FROM periods
GROUP BY customer_id
HAVING backward + zero_length + repeated_keys > 0
