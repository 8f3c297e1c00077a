"""Scans: the project's tables, the indicator catalog and landed API responses."""
