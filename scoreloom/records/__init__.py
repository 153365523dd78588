"""Build scorecards from queued records and saved sheets, and run data quality checks."""
