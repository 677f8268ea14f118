"""Reading marketplace tables and CSV exports; writing tables safely."""
