"""Data quality reports on the raw inputs: which records a load would reject, and why."""
