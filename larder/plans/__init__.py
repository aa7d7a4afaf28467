"""Named end-to-end jobs.

Each job takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` per table) and returns a lazy DataFrame.
"""
