"""Batch jobs that write tables and files: scrape, enrich, load, merge, report and serve."""
