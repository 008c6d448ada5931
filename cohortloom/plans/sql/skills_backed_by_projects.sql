-- uses: technologies
WITH spans AS (
    SELECT person_id, technology AS skill, id,
           range(start_date, ifnull(end_date, DATE '2025-12-31'), INTERVAL 1 DAY) AS days
    FROM technologies
)
SELECT person_id, skill, claimed_years, count(id) AS projects,
       CAST(list_unique(flatten(list(days))) AS BIGINT) AS days_used
FROM (
    SELECT person_id, trim(lower(name), ' ') AS skill, max(years) AS claimed_years
    FROM person_skills
    WHERE skill <> ''
    GROUP BY ALL
)
LEFT JOIN spans USING (person_id, skill)
GROUP BY ALL
