"""Jobs over a data root: each function reads the tables it needs and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet table per
name (see ``tidemark.sources.tables``), plus keyword parameters.
"""
