"""Declarative data quality checks for the warehouse, and audits of the feed and its timetables."""
