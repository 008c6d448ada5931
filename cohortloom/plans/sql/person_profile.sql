SELECT id AS person_id, * EXCLUDE (id, summary) FROM persons
