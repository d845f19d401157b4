SELECT DISTINCT * EXCLUDE (loaded_at) FROM agent_productivity
