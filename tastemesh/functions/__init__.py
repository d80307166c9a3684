"""Column expressions, and the array helpers that run inside tasks."""
