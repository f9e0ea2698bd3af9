"""Ready-made queries over a folder of typed tables.

Each query is a function ``(spark, data_dir, **params) -> DataFrame`` that loads
the tables it needs with their declared schemas and returns a lazy plan. Where
a query's answer can be stated in plain SQL, its module carries that SQL as a
constant named after what it computes; the test suite runs it with DuckDB
over the same Parquet files and compares the answers.
"""
