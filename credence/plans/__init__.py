"""Named jobs. Each takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the job's result as a DataFrame.

Modules holding a job also hold, as ``*_SQL`` constants, a plain SQL
statement of what the job returns over the same tables; the tests run that
SQL in DuckDB and compare.
"""
