"""Runnable jobs: each takes a session and the folder holding the review tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame."""
