"""Jobs: each reads the tables under a root folder and returns a DataFrame.

Every job function takes ``(spark, root)``.  Where a job's result can be
stated in SQL, the module keeps that SQL beside it as a constant; the test
suite runs it in DuckDB over the same Parquet files and compares.
"""
