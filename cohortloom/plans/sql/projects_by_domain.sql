SELECT person_id, domain, count(*) AS projetos, count(*) - count(end_date) AS em_andamento
FROM person_projects
GROUP BY ALL
