"""adsentry: advertising measurement and data-quality jobs on Spark.

Every job is a function from DataFrames to a DataFrame, built from Spark's own
SQL functions so that Catalyst can push filters into the Parquet scans, prune
columns and pick join strategies at run time.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
