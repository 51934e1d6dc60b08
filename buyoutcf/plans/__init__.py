"""Named jobs over the input tables, each a function ``(spark, folder) -> DataFrame``.

Modules group jobs by theme. Where a job's result can be stated in plain
SQL, the module also holds that SQL (written for DuckDB over views named
like the input tables) as a top-level constant; the tests compare the two.
"""
