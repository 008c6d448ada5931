SELECT skill,
       CAST(row_number() OVER (PARTITION BY skill ORDER BY score DESC, person_id) AS INT)
           AS position,
       person_id, score, count(*) OVER (PARTITION BY skill) AS holders
FROM (
    SELECT trim(lower(name), ' ') AS skill, person_id, max(2 * level + years) AS score
    FROM person_skills
    WHERE skill <> ''
    GROUP BY ALL
)
QUALIFY position <= 10
