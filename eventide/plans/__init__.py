"""Ready-made jobs over the stored tables, one function per result.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables, and returns a DataFrame. Several modules also carry DuckDB SQL
that states the same result independently; the tests compare both.
"""
