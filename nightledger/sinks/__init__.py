"""Sinks for output tables: a Spark catalog database, a relational database, or CSV files for a bulk loader."""
