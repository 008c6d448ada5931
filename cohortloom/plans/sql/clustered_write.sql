FROM person_projects
