"""Named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries run the operators and jobs on a dataset's tables with the service's default settings.
Any output is written to a new scratch directory, never to the dataset.

Each module ``NAME`` has a companion ``NAME_sql`` that defines the exact expected results of its
queries in DuckDB SQL.
"""
