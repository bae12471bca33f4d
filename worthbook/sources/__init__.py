"""Readers and writers for Parquet tables, CSV and JSON files, and configuration."""
