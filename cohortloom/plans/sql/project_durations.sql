SELECT person_id, id AS project_id, title, role, domain,
       CAST(ifnull(end_date, DATE '2025-12-31') - start_date AS INT) AS duration_days
FROM person_projects
