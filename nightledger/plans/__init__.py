"""End-to-end jobs that read sources, run data quality checks and load the warehouse."""
