-- uses: technologies
SELECT domain, technology, count(*) AS projects, count(DISTINCT person_id) AS people,
       count(*) / any_value(total) AS share
FROM technologies
JOIN (SELECT id, count(*) OVER (PARTITION BY domain) AS total FROM person_projects) USING (id)
GROUP BY domain, technology
