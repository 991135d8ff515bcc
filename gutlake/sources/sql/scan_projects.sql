SELECT * FROM project_details
