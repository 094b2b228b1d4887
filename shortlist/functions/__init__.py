"""Column expressions and small per-batch helpers; nothing here runs a job."""
