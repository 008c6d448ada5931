SELECT person_id,
       CAST(row_number() OVER (
           PARTITION BY person_id ORDER BY 2 * level + years DESC, last_used DESC NULLS FIRST, id
       ) AS INT) AS position,
       id AS skill_id, name, level, years, 2 * level + years AS score
FROM person_skills
QUALIFY position <= 5
