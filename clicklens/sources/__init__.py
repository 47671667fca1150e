"""Reading search logs and storing derived tables."""
