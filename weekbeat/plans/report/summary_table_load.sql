SELECT DATE '2025-03-03' AS as_of, * FROM (${project_movement_export})
