"""Column expressions used across the jobs. None of them is a Python UDF."""
