"""Readers for complaint tables, CSV files and delivered lines, and the writers of results."""
