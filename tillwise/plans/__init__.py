"""Batch reports and jobs. Each takes a SparkSession and a table source and returns a DataFrame.

Jobs also take an ``output_dir`` for the tables they publish, which defaults to a new temporary directory.
Each module has a matching ``*_sql`` module with the equivalent DuckDB SQL, used as a reference in tests.
"""
