"""Named queries over a data directory.

Each query takes a SparkSession and the directory and returns a DataFrame. Queries that run a job
write its tables to a new directory under ``spark.checkpoint.dir`` and read the result back from there.

Each module has a matching ``<module>_sql`` with reference implementations in plain DuckDB SQL, which
are not designed to scale. The tests compare the results of the two.
"""
