"""Whole jobs. Each job function takes a session and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
