"""Named queries over a directory of market tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL; the tests compare their results.
"""
