SELECT * FROM (${project_movement_export}) WHERE num_workflows_prev IS NOT NULL
