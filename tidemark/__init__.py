"""tidemark: composite indices from mixed-frequency indicator feeds, on Spark.

The library turns landed API responses and vintage feeds of economic
indicators into validated, aligned panels, fits incremental principal
components per panel and publishes a 0-100 composite score, together with
all-or-nothing snapshots of the cleaned inputs.

Every operator is a plain function from DataFrames to a DataFrame, so jobs
compose with ``DataFrame.transform`` and Catalyst sees one plan end to end.
Operators that group or order take ``keys``: the columns that identify
independent panels (by default ``panel_id``), so one call handles millions
of panels at once.
"""

__version__ = "0.1.0"
