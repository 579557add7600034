"""Column expressions. Nothing here starts a job, and nothing calls Python per row."""
