-- uses: touches
SELECT from_campaign, campaign AS to_campaign, count(*) AS switches,
       count(DISTINCT customer_id) AS customers
FROM (
    SELECT *,
           lag(campaign) OVER (PARTITION BY customer_id ORDER BY happened_at, id) AS from_campaign
    FROM touches
)
WHERE from_campaign <> campaign
GROUP BY ALL
