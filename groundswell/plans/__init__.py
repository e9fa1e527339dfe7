"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They combine sources, operators and sinks with the default settings, and write any output to a new
directory in the workspace. Each module ``x`` has a companion ``x_sql``, a reference implementation
in plain DuckDB SQL that the tests compare against and that is not designed to scale.
"""
