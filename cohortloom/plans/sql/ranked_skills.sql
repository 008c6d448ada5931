SELECT person_id, id AS skill_id, name, years, level,
       CAST(rank() OVER (PARTITION BY person_id ORDER BY (years, level) DESC) AS INT) AS r
FROM person_skills
QUALIFY r <= 5
