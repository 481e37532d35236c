"""End-to-end jobs. Each public job takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from ``tables_dir`` and returns its result DataFrame. Jobs that must persist results
write them under the shared checkpoint folder and return the written table.

Beside most jobs is a DuckDB SQL text (``*_SQL``) stating the same result over the same
tables, registered as views under their table names; the tests compare the two.
"""
