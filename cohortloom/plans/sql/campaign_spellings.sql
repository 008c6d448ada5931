-- uses: touches
SELECT first(campaign) OVER (PARTITION BY folded ORDER BY touches DESC, campaign) AS usual_spelling,
       campaign, touches
FROM (
    SELECT campaign, trim(strip_accents(lower(campaign)), ' ') AS folded, count(*) AS touches
    FROM touches
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
