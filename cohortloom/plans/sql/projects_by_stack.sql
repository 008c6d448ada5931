SELECT person_id, id AS project_id, title
FROM person_projects
WHERE regexp_matches(lower(tech_stack), 'java|sql')
