-- Every project with each distinct entry of its stack.
SELECT DISTINCT id, person_id, domain, start_date, end_date, trim(lower(entry), ' ') AS technology
FROM (SELECT *, unnest(string_split(tech_stack, ',')) AS entry FROM person_projects)
WHERE technology <> ''
