"""Reading source tables and publishing result tables."""
