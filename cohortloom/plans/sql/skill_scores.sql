SELECT id AS skill_id, * EXCLUDE (id), 2 * level + years AS score FROM person_skills
