-- uses: touches
WITH marked AS (
    SELECT *, campaign IS DISTINCT FROM
              lag(campaign) OVER (PARTITION BY customer_id ORDER BY happened_at, id) AS opens
    FROM touches
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY happened_at, id)
              AS spell_no
    FROM marked
)
SELECT customer_id, spell_no, campaign, min(happened_at) AS valid_from,
       lead(min(happened_at)) OVER (PARTITION BY customer_id ORDER BY spell_no) AS valid_to,
       valid_to IS NULL AS "current", count(*) AS touches
FROM numbered
GROUP BY customer_id, spell_no, campaign
