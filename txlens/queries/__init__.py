"""Predefined queries and jobs over a data directory. Each is a function of `(spark, data_dir)`.

Queries that write tables use scratch storage (see `txlens.plans.scratch`). Each module has a matching `_sql`
module with reference implementations in plain DuckDB SQL, written for clarity; the tests compare the two.
"""
