"""Named queries over a data directory.

Each public function takes a SparkSession and the directory containing the tables listed in
``newsweir.schemas``, and returns a DataFrame. Queries that wrap a job run it with a scratch output
directory and read the result back.

Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL, where SQL can express
the query.
"""
