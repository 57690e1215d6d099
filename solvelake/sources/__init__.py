"""Readers and writers for Parquet tables, CSV files, stored pages, stored API responses and databases."""
