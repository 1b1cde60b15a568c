"""Readers for the raw sources: Parquet tables, delivered CSV and GeoJSON files, and change feeds."""
