"""Reports on the bicycle hire service. Each takes a SparkSession and the table locations, and returns a DataFrame.

In all reports, duplicate rows count once, nulls form their own group and strings are compared without normalization.
Each ``_SQL`` constant is a simple DuckDB reference query that the tests use to verify the function above it.
"""
