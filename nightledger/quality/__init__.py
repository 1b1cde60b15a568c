"""Data quality: star schema reconciliation, quarantine of invalid rows, and source profiling."""
